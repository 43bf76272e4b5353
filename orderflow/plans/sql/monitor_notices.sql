-- Staff notices for every change and send-once customer notices.
WITH rows_ AS (
    SELECT DISTINCT sheet_id, snapshot_id, row_num, cells FROM ledger_snapshots WHERE row_num >= 2
),
named AS (
    SELECT sheet_id, snapshot_id, row_num,
           coalesce(cells[1], '') AS serial, coalesce(cells[2], '') AS name, coalesce(cells[3], '') AS phone,
           coalesce(cells[4], '') AS postal_code, coalesce(cells[5], '') AS address, coalesce(cells[6], '') AS box_count,
           coalesce(cells[7], '') AS note, coalesce(cells[8], '') AS received_date, coalesce(cells[9], '') AS desired_date,
           coalesce(cells[12], '') AS arrival_mark, coalesce(cells[13], '') AS tracking_no,
           CAST(coalesce(list_max(list_transform(range(1, 10), lambda i: CASE WHEN coalesce(regexp_replace(cells[i], '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') <> '' THEN i END)), 0) AS INTEGER) AS width
    FROM rows_
),
watched AS (
    SELECT sheet_id, snapshot_id, row_num, 'M' AS kind, regexp_replace(tracking_no, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS value FROM named
    UNION ALL
    SELECT sheet_id, snapshot_id, row_num, 'L' AS kind, regexp_replace(arrival_mark, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS value FROM named
),
watched_kept AS (SELECT * FROM watched WHERE value <> ''),
firsts AS (
    SELECT sheet_id, kind, row_num, value, min(snapshot_id) AS first_id,
           min(snapshot_id) FILTER (WHERE width > 0) AS snapshot_id
    FROM watched_kept JOIN named USING (sheet_id, snapshot_id, row_num) GROUP BY ALL
),
baselines AS (SELECT sheet_id, min(snapshot_id) AS baseline FROM ledger_snapshots GROUP BY sheet_id),
changes AS (
    SELECT f.sheet_id, f.kind, f.row_num, f.value, f.snapshot_id
    FROM firsts f JOIN baselines b USING (sheet_id) WHERE f.first_id > b.baseline AND f.snapshot_id IS NOT NULL
)
, rows_at AS (
    SELECT c.*, n.name, n.phone, n.desired_date AS raw_date, coalesce(strftime(TRY_CAST(
            regexp_extract(replace(replace(regexp_replace(coalesce(n.desired_date, ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '''', ''), '"', ''), '^([0-9]{4})(?:-([0-9]{1,2})-([0-9]{1,2})|/([0-9]{1,2})/([0-9]{1,2})|\. ?([0-9]{1,2})\. ?([0-9]{1,2})|년([0-9]{1,2})월([0-9]{1,2})일)$', 1) || '-' ||
            lpad(coalesce(nullif(regexp_extract(replace(replace(regexp_replace(coalesce(n.desired_date, ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '''', ''), '"', ''), '^([0-9]{4})(?:-([0-9]{1,2})-([0-9]{1,2})|/([0-9]{1,2})/([0-9]{1,2})|\. ?([0-9]{1,2})\. ?([0-9]{1,2})|년([0-9]{1,2})월([0-9]{1,2})일)$', 2), ''), nullif(regexp_extract(replace(replace(regexp_replace(coalesce(n.desired_date, ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '''', ''), '"', ''), '^([0-9]{4})(?:-([0-9]{1,2})-([0-9]{1,2})|/([0-9]{1,2})/([0-9]{1,2})|\. ?([0-9]{1,2})\. ?([0-9]{1,2})|년([0-9]{1,2})월([0-9]{1,2})일)$', 4), ''), nullif(regexp_extract(replace(replace(regexp_replace(coalesce(n.desired_date, ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '''', ''), '"', ''), '^([0-9]{4})(?:-([0-9]{1,2})-([0-9]{1,2})|/([0-9]{1,2})/([0-9]{1,2})|\. ?([0-9]{1,2})\. ?([0-9]{1,2})|년([0-9]{1,2})월([0-9]{1,2})일)$', 6), ''), regexp_extract(replace(replace(regexp_replace(coalesce(n.desired_date, ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '''', ''), '"', ''), '^([0-9]{4})(?:-([0-9]{1,2})-([0-9]{1,2})|/([0-9]{1,2})/([0-9]{1,2})|\. ?([0-9]{1,2})\. ?([0-9]{1,2})|년([0-9]{1,2})월([0-9]{1,2})일)$', 8)), 2, '0') || '-' ||
            lpad(coalesce(nullif(regexp_extract(replace(replace(regexp_replace(coalesce(n.desired_date, ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '''', ''), '"', ''), '^([0-9]{4})(?:-([0-9]{1,2})-([0-9]{1,2})|/([0-9]{1,2})/([0-9]{1,2})|\. ?([0-9]{1,2})\. ?([0-9]{1,2})|년([0-9]{1,2})월([0-9]{1,2})일)$', 3), ''), nullif(regexp_extract(replace(replace(regexp_replace(coalesce(n.desired_date, ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '''', ''), '"', ''), '^([0-9]{4})(?:-([0-9]{1,2})-([0-9]{1,2})|/([0-9]{1,2})/([0-9]{1,2})|\. ?([0-9]{1,2})\. ?([0-9]{1,2})|년([0-9]{1,2})월([0-9]{1,2})일)$', 5), ''), nullif(regexp_extract(replace(replace(regexp_replace(coalesce(n.desired_date, ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '''', ''), '"', ''), '^([0-9]{4})(?:-([0-9]{1,2})-([0-9]{1,2})|/([0-9]{1,2})/([0-9]{1,2})|\. ?([0-9]{1,2})\. ?([0-9]{1,2})|년([0-9]{1,2})월([0-9]{1,2})일)$', 7), ''), regexp_extract(replace(replace(regexp_replace(coalesce(n.desired_date, ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '''', ''), '"', ''), '^([0-9]{4})(?:-([0-9]{1,2})-([0-9]{1,2})|/([0-9]{1,2})/([0-9]{1,2})|\. ?([0-9]{1,2})\. ?([0-9]{1,2})|년([0-9]{1,2})월([0-9]{1,2})일)$', 9)), 2, '0')
        AS DATE), '%Y-%m-%d'), replace(replace(regexp_replace(coalesce(n.desired_date, ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '''', ''), '"', '')) AS desired_date
    FROM changes c LEFT JOIN named n USING (sheet_id, snapshot_id, row_num)
),
customer AS (
    SELECT * FROM rows_at
    WHERE regexp_replace(coalesce(name, ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> '' AND regexp_replace(coalesce(phone, ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> '' AND regexp_replace(coalesce(raw_date, ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> ''
    QUALIFY row_number() OVER (PARTITION BY sheet_id, phone, desired_date, kind ORDER BY snapshot_id, row_num, value) = 1
)
SELECT sheet_id, snapshot_id, kind, row_num, value, 'staff' AS audience,
       kind = 'M' AND regexp_replace(coalesce(raw_date, ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '' AS short_row,
       coalesce(name, '') AS name, coalesce(phone, '') AS phone, desired_date
FROM rows_at
UNION ALL
SELECT sheet_id, snapshot_id, kind, row_num, value, 'customer', false, name, phone, desired_date FROM customer
