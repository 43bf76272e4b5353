-- Snapshots from a row's first appearance to its arrival mark and tracking number.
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
)
SELECT sheet_id, row_num, min(snapshot_id) AS first_seen,
       min(snapshot_id) FILTER (WHERE regexp_replace(arrival_mark, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> '') AS first_arrival,
       min(snapshot_id) FILTER (WHERE regexp_replace(tracking_no, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> '') AS first_tracking,
       min(snapshot_id) FILTER (WHERE regexp_replace(tracking_no, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> '') - min(snapshot_id) AS weeks_to_tracking
FROM named WHERE regexp_replace(name, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> '' GROUP BY sheet_id, row_num
