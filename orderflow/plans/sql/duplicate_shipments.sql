-- Orders the warehouse accepted more than once.
SELECT message_key, count(*) AS ok_count, count(DISTINCT run_id) AS runs,
       min(attempted_at) AS first_ok_at, max(attempted_at) AS last_ok_at
FROM send_receipts WHERE target = 'warehouse' AND outcome = 'ok'
GROUP BY message_key HAVING count(*) >= 2
