-- Watched values never seen before in a sheet, after its baseline snapshot.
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
    SELECT sheet_id, kind, row_num, value, min(snapshot_id) AS snapshot_id FROM watched_kept GROUP BY ALL
),
baselines AS (SELECT sheet_id, min(snapshot_id) AS baseline FROM ledger_snapshots GROUP BY sheet_id),
changes AS (
    SELECT f.sheet_id, f.kind, f.row_num, f.value, f.snapshot_id
    FROM firsts f JOIN baselines b USING (sheet_id) WHERE f.snapshot_id > b.baseline
)
SELECT * FROM changes
