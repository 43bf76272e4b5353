-- Seoul M/d of each message.
WITH scanned AS (
    SELECT arrival_seq, received_at, event_id, event_time, event.type AS event_type, event.subtype AS subtype,
           event."user" AS "user", event.channel AS channel, event.ts AS ts, event.text AS text,
           event.attachments AS attachments
    FROM chat_events
    WHERE type = 'event_callback' AND event IS NOT NULL
),
keyed AS (
    SELECT *,
           CASE WHEN event_id IS NOT NULL AND regexp_replace(event_id, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> '' THEN event_id
                ELSE 'h:' || md5(to_json(struct_pack(
                    text := coalesce(text, ''),
                    attachments := coalesce(attachments, []::STRUCT(text VARCHAR)[])))) END AS event_key
    FROM scanned
),
deduped AS (
    SELECT * FROM keyed
    QUALIFY row_number() OVER (PARTITION BY event_key ORDER BY arrival_seq) = 1
),
raw_texts AS (
    SELECT *,
           CASE WHEN text IS NOT NULL AND text <> '' THEN text
                ELSE (list_filter(attachments, lambda a: a.text IS NOT NULL))[1].text END AS raw_text
    FROM deduped WHERE event_type = 'message'
),
messages AS (
    SELECT *, regexp_replace(regexp_replace(raw_text, '<[^>|]+\|([^>]+)>', '\1', 'g'), '<([^<>|]+)>', '\1', 'g') AS clean_text
    FROM raw_texts
),
kept AS (SELECT * FROM messages WHERE clean_text IS NOT NULL AND clean_text <> '')
SELECT event_key, month(d) || '/' || day(d) AS received_date FROM (SELECT event_key, CASE WHEN regexp_full_match(regexp_replace(ts, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN DATE '1970-01-01' + CAST(floor((CAST(regexp_replace(ts, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) + 32400) / 86400) AS INTEGER)
                WHEN (ts IS NULL OR regexp_replace(ts, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '') AND event_time IS NOT NULL
                THEN DATE '1970-01-01' + CAST(floor((event_time + 32400) / 86400) AS INTEGER)
                ELSE DATE '1970-01-01' + CAST(floor((epoch(received_at) + 32400) / 86400) AS INTEGER) END AS d FROM kept)
