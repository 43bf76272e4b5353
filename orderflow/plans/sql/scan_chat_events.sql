-- Real event callbacks, flattened.
WITH scanned AS (
    SELECT arrival_seq, received_at, event_id, event_time, event.type AS event_type, event.subtype AS subtype,
           event."user" AS "user", event.channel AS channel, event.ts AS ts, event.text AS text,
           event.attachments AS attachments
    FROM chat_events
    WHERE type = 'event_callback' AND event IS NOT NULL
)
SELECT * FROM scanned
