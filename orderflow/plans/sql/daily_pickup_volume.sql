-- Requests, boxes, phones and events per Seoul day of receipt.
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
kept AS (SELECT * FROM messages WHERE clean_text IS NOT NULL AND clean_text <> ''),
split_lines AS (
    SELECT *, string_split(clean_text, chr(10)) AS ls FROM kept
),
all_lines AS (
    SELECT event_key, arrival_seq, received_at, ts, event_time, unnest(ls) AS line,
           CAST(generate_subscripts(ls, 1) AS INTEGER) AS line_no
    FROM split_lines
),
req_lines AS (
    SELECT * FROM all_lines
    WHERE len(string_split(line, '|')) >= 5
      AND NOT contains(string_split(line, '|')[1], '이름')
      AND NOT contains(string_split(line, '|')[1], '연락처')
),
fields AS (
    SELECT *, string_split(line, '|') AS p FROM req_lines
),
trimmed AS (
    SELECT event_key, arrival_seq, line_no, received_at, ts, event_time,
           regexp_replace(p[1], '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS f1, regexp_replace(p[2], '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS f2, regexp_replace(p[3], '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS f3, regexp_replace(p[4], '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS f4,
           regexp_replace(replace(replace(p[5], '개', ''), '+', ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS f5
    FROM fields
),
requests AS (
    SELECT event_key, arrival_seq, line_no, f1 AS name, f2 AS phone,
           CASE WHEN starts_with(f3, '(') AND strpos(f3, ')') > 0 THEN substr(f3, 2, strpos(f3, ')') - 2) ELSE '' END AS postal_code,
           CASE WHEN starts_with(f3, '(') AND strpos(f3, ')') > 0 THEN regexp_replace(substr(f3, strpos(f3, ')') + 1), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') ELSE f3 END AS address,
           f4 AS desired_date,
           CASE WHEN regexp_full_match(f5, '-?[0-9]+') THEN coalesce(TRY_CAST(f5 AS BIGINT), 1) ELSE 1 END AS box_count,
           CASE WHEN regexp_full_match(regexp_replace(ts, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN DATE '1970-01-01' + CAST(floor((CAST(regexp_replace(ts, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) + 32400) / 86400) AS INTEGER)
                WHEN (ts IS NULL OR regexp_replace(ts, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '') AND event_time IS NOT NULL
                THEN DATE '1970-01-01' + CAST(floor((event_time + 32400) / 86400) AS INTEGER)
                ELSE DATE '1970-01-01' + CAST(floor((epoch(received_at) + 32400) / 86400) AS INTEGER) END AS received_day
    FROM trimmed
)
SELECT received_day AS day, count(*) AS requests,
       CAST(coalesce(sum(CASE WHEN box_count > 0 THEN box_count END), 0) AS BIGINT) AS boxes,
       count(DISTINCT CASE WHEN regexp_replace(phone, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> '' THEN phone END) AS phones,
       count(DISTINCT event_key) AS events
FROM requests GROUP BY received_day
