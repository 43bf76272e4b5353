-- Per mapping source: totals, blanks, repeated keys and shared targets.
WITH strict_rows AS (
    SELECT DISTINCT source, row_num, regexp_replace(coalesce(source_sku, ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS k, regexp_replace(coalesce(target_sku, ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS t
    FROM sku_mappings WHERE row_num > 1
),
strict_dim AS (
    SELECT source, k AS source_sku, t AS target_sku, row_num FROM strict_rows WHERE k <> '' AND t <> ''
    QUALIFY row_number() OVER (PARTITION BY source, k ORDER BY row_num DESC) = 1
)
, totals AS (SELECT source, count(*) AS total FROM strict_dim GROUP BY source),
blanks AS (
    SELECT source, count(*) FILTER (WHERE k = '') AS blank_keys, count(*) FILTER (WHERE k <> '' AND t = '') AS blank_targets
    FROM strict_rows GROUP BY source
),
dups AS (
    SELECT source, count(*) AS duplicate_keys FROM (
        SELECT source, k FROM strict_rows WHERE k <> '' GROUP BY source, k HAVING count(*) > 1) GROUP BY source
),
shared AS (
    SELECT source, count(*) AS shared_targets FROM (
        SELECT source, target_sku FROM strict_dim GROUP BY source, target_sku HAVING count(*) > 1) GROUP BY source
),
sources AS (SELECT DISTINCT source FROM sku_mappings)
SELECT s.source, coalesce(total, 0) AS total, coalesce(blank_keys, 0) AS blank_keys,
       coalesce(blank_targets, 0) AS blank_targets, coalesce(duplicate_keys, 0) AS duplicate_keys,
       coalesce(shared_targets, 0) AS shared_targets
FROM sources s LEFT JOIN totals USING (source) LEFT JOIN blanks USING (source)
LEFT JOIN dups USING (source) LEFT JOIN shared USING (source)
