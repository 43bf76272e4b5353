-- First blank name row, last used row and append position per sheet snapshot.
WITH b AS (
    SELECT sheet_id, snapshot_id, row_num, coalesce(regexp_replace(cells[2], '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') = '' AS blank
    FROM ledger_snapshots
)
SELECT sheet_id, snapshot_id,
       coalesce(min(row_num) FILTER (WHERE blank), max(row_num) + 1) AS first_empty,
       coalesce(max(row_num) FILTER (WHERE NOT blank), 0) AS last_used,
       coalesce(max(row_num) FILTER (WHERE NOT blank), 0) + 1 AS append_at
FROM b GROUP BY sheet_id, snapshot_id
