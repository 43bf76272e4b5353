-- Longest runs of neighbouring snapshots in which a ledger row keeps its cells.
WITH l AS (SELECT DISTINCT sheet_id, snapshot_id, taken_at, row_num, cells FROM ledger_snapshots),
s AS (
  SELECT sheet_id, snapshot_id, row_number() OVER (PARTITION BY sheet_id ORDER BY snapshot_id) AS place,
         max(snapshot_id) OVER (PARTITION BY sheet_id) AS newest
  FROM (SELECT DISTINCT sheet_id, snapshot_id FROM l)
),
numbered AS (
  -- Equal cells in neighbouring snapshots have the same difference of both numbers.
  SELECT l.*, s.newest, s.place - row_number() OVER (PARTITION BY sheet_id, row_num, to_json(cells) ORDER BY s.place) AS run
  FROM l JOIN s USING (sheet_id, snapshot_id)
)
SELECT sheet_id, row_num, min(snapshot_id) AS first_snapshot, max(snapshot_id) AS last_snapshot,
       arg_min(taken_at, snapshot_id) AS valid_from, max(snapshot_id) = max(newest) AS is_current, any_value(cells) AS cells
FROM numbered
GROUP BY sheet_id, row_num, to_json(cells), run
