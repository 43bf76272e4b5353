-- Fetch or send slot of each fetch time, in Seoul time with holidays.
WITH t AS (
    SELECT response_id, CAST(to_timestamp(epoch_us(fetched_at) / 1000000.0 + 32400) AT TIME ZONE 'UTC' AS TIMESTAMP) AS seoul_time
    FROM shop_responses
)
SELECT response_id, seoul_time,
       CASE WHEN isodow(seoul_time) <= 5 AND hour(seoul_time) = 13
                 AND CAST(seoul_time AS DATE) NOT IN (SELECT holiday FROM holidays)
            THEN CASE WHEN minute(seoul_time) < 30 THEN 'fetch' ELSE 'send' END END AS slot
FROM t
