-- Current warehouse state per order.
WITH feed AS (SELECT DISTINCT * FROM tracking_feed),
latest AS (
    SELECT * FROM feed QUALIFY row_number() OVER (PARTITION BY client_order_no ORDER BY updated_at DESC, update_id DESC) = 1
),
tracked AS (
    SELECT * FROM feed WHERE regexp_replace(coalesce(tracking_no, ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> ''
    QUALIFY row_number() OVER (PARTITION BY client_order_no ORDER BY updated_at DESC, update_id DESC) = 1
),
counts AS (SELECT client_order_no, count(DISTINCT update_id) AS updates FROM feed GROUP BY client_order_no)
SELECT l.client_order_no, l.outbound_id, l.status, l.updated_at, t.tracking_no, t.carrier, c.updates
FROM latest l LEFT JOIN tracked t USING (client_order_no) JOIN counts c USING (client_order_no)
