-- Current status of every outbound id a successful warehouse send returned.
WITH ids AS (
    SELECT DISTINCT json_extract_string(response, '$.outboundId') AS outbound_id
    FROM send_receipts WHERE target = 'warehouse' AND outcome = 'ok'
),
latest AS (
    SELECT * FROM tracking_feed QUALIFY row_number() OVER (PARTITION BY outbound_id ORDER BY updated_at DESC, update_id DESC) = 1
)
SELECT i.outbound_id, l.status, l.tracking_no, l.updated_at
FROM ids i LEFT JOIN latest l USING (outbound_id) WHERE i.outbound_id IS NOT NULL
