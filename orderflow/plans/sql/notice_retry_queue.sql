-- Notice keys (chat, gateway) without any successful attempt, with the latest attempt's outcome and error,
-- aged in whole minutes from the first attempt to the newest attempt on record.
WITH per_key AS (
    SELECT target, message_key, count(*) AS attempts,
           count(*) FILTER (WHERE outcome = 'ok') AS ok,
           min(attempted_at) AS first_attempt_at, max(attempted_at) AS last_attempt_at
    FROM send_receipts
    WHERE target IN ('chat', 'gateway') AND message_key IS NOT NULL
    GROUP BY target, message_key
),
latest AS (
    SELECT target, message_key, outcome AS last_outcome, error AS last_error
    FROM send_receipts
    WHERE target IN ('chat', 'gateway') AND message_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY target, message_key
                               ORDER BY attempted_at DESC NULLS LAST, receipt_id DESC NULLS LAST) = 1
),
newest AS (SELECT max(attempted_at) AS t FROM send_receipts)
SELECT p.target, p.message_key, p.attempts, p.first_attempt_at, p.last_attempt_at, l.last_outcome, l.last_error,
       CAST(floor((epoch_us(n.t) - epoch_us(p.first_attempt_at)) / 60000000) AS BIGINT) AS age_minutes
FROM per_key p JOIN latest l USING (target, message_key), newest n
WHERE p.ok = 0
