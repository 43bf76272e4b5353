-- The mapping CSV read by its header: columns SKU and 그룹.
WITH csv AS (SELECT DISTINCT row_num, source_sku, target_sku FROM sku_mappings WHERE source = 'csv'),
header AS (SELECT source_sku AS h1, target_sku AS h2 FROM csv WHERE row_num = 1)
SELECT row_num,
       coalesce(CASE WHEN h1 = 'SKU' THEN source_sku WHEN h2 = 'SKU' THEN target_sku END, '') AS source_sku,
       coalesce(CASE WHEN h1 = '그룹' THEN source_sku WHEN h2 = '그룹' THEN target_sku END, '') AS target_sku
FROM csv, header
WHERE row_num > 1 AND 'SKU' IN (h1, h2) AND '그룹' IN (h1, h2)
