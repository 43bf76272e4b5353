-- Latest landed detail record per fetched order number; NULL detail when none was found.
WITH numbers AS (
    SELECT DISTINCT order_no FROM (
        SELECT coalesce(
            CASE WHEN json_type(o, '$.orderNo') = 'VARCHAR' AND json_extract_string(o, '$.orderNo') <> '' THEN json_extract_string(o, '$.orderNo')
                 WHEN json_type(o, '$.orderNo') IN ('BIGINT', 'UBIGINT') AND json_extract_string(o, '$.orderNo') <> '0' THEN json_extract_string(o, '$.orderNo') END,
            CASE WHEN json_type(o, '$.order_no') = 'VARCHAR' AND json_extract_string(o, '$.order_no') <> '' THEN json_extract_string(o, '$.order_no')
                 WHEN json_type(o, '$.order_no') IN ('BIGINT', 'UBIGINT') AND json_extract_string(o, '$.order_no') <> '0' THEN json_extract_string(o, '$.order_no') END,
            CASE WHEN json_type(o, '$.orderNumber') = 'VARCHAR' AND json_extract_string(o, '$.orderNumber') <> '' THEN json_extract_string(o, '$.orderNumber')
                 WHEN json_type(o, '$.orderNumber') IN ('BIGINT', 'UBIGINT') AND json_extract_string(o, '$.orderNumber') <> '0' THEN json_extract_string(o, '$.orderNumber') END,
            CASE WHEN json_type(o, '$.id') = 'VARCHAR' AND json_extract_string(o, '$.id') <> '' THEN json_extract_string(o, '$.id')
                 WHEN json_type(o, '$.id') IN ('BIGINT', 'UBIGINT') AND json_extract_string(o, '$.id') <> '0' THEN json_extract_string(o, '$.id') END
        ) AS order_no
        FROM (
            SELECT unnest(CASE
                WHEN json_type(b) = 'ARRAY' THEN CAST(b AS JSON[])
                WHEN json_type(b, '$.orders') = 'ARRAY' THEN CAST(json_extract(b, '$.orders') AS JSON[])
                WHEN json_type(b, '$.data') = 'ARRAY' THEN CAST(json_extract(b, '$.data') AS JSON[])
                WHEN json_type(b) = 'OBJECT' THEN [b] END) AS o
            FROM (SELECT TRY_CAST(body AS JSON) AS b FROM shop_responses WHERE endpoint = 'orders' AND http_status = 200)
        ) WHERE json_type(o) = 'OBJECT'
    ) WHERE order_no IS NOT NULL
),
details AS (
    SELECT request_key AS order_no, fetched_at, body FROM shop_responses
    WHERE endpoint = 'order_detail' AND http_status = 200
    QUALIFY row_number() OVER (PARTITION BY request_key ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT n.order_no, json_extract_string(d.body, '$.orderStatusType') AS detail_status,
       json_extract_string(d.body, '$.payType') AS pay_type,
       TRY_CAST(json_extract(d.body, '$.claimCount') AS BIGINT) AS claim_count, d.fetched_at
FROM numbers n LEFT JOIN details d USING (order_no)
