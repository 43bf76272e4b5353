-- Delivery delay per Seoul day of arrival (threshold one day).
WITH d AS (
    SELECT DATE '1970-01-01' + CAST(floor((epoch_us(received_at) + 32400000000) / 86400000000) AS INTEGER) AS day,
           epoch_us(received_at) - event_time * 1000000 AS delay_us
    FROM chat_events WHERE event_time IS NOT NULL
)
SELECT day, count(*) AS deliveries, count(*) FILTER (WHERE delay_us > 86400000000) AS late,
       CAST(trunc(max(delay_us) / 1000000) AS BIGINT) AS max_delay_s
FROM d GROUP BY day
