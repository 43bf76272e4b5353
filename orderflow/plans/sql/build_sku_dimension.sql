-- Strict mapping dimension of the 'sheet' source.
WITH strict_rows AS (
    SELECT DISTINCT source, row_num, regexp_replace(coalesce(source_sku, ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS k, regexp_replace(coalesce(target_sku, ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS t
    FROM sku_mappings WHERE row_num > 1
),
strict_dim AS (
    SELECT source, k AS source_sku, t AS target_sku, row_num FROM strict_rows WHERE k <> '' AND t <> ''
    QUALIFY row_number() OVER (PARTITION BY source, k ORDER BY row_num DESC) = 1
)
SELECT source_sku, target_sku, row_num FROM strict_dim WHERE source = 'sheet'
