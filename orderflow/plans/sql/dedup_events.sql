-- Earliest delivery per event key, before any type filter.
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
)
SELECT event_key, arrival_seq, received_at, event_type, ts, event_time, text, attachments FROM deduped
