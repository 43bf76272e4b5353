-- Stored processed keys per kind with first storage time and copies.
SELECT kind, key, min(recorded_at) AS first_recorded_at, count(*) AS times FROM processed_keys GROUP BY kind, key
