-- Delivery attempts per target and Seoul day.
WITH ok_keys AS (SELECT DISTINCT target, message_key FROM send_receipts WHERE outcome = 'ok'),
r AS (
    SELECT s.*, o.message_key IS NOT NULL AS ever_ok,
           DATE '1970-01-01' + CAST(floor((epoch_us(attempted_at) + 32400000000) / 86400000000) AS INTEGER) AS day
    FROM send_receipts s LEFT JOIN ok_keys o USING (target, message_key)
)
SELECT target, day, count(*) AS attempts, count(*) FILTER (WHERE outcome = 'ok') AS ok,
       count(*) FILTER (WHERE outcome = 'falsy') AS falsy, count(*) FILTER (WHERE outcome = 'error') AS errors,
       count(DISTINCT message_key) AS keys, count(DISTINCT message_key) FILTER (WHERE NOT ever_ok) AS unresolved
FROM r GROUP BY target, day
