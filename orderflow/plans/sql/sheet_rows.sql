-- All-text product log rows: 상품명 and 상품번호.
WITH cells_ AS (SELECT DISTINCT file_name, row_num, cells FROM export_cells),
headers AS (SELECT file_name, cells AS header FROM cells_ WHERE row_num = 1),
data AS (
    SELECT c.file_name, c.row_num, c.cells, h.header FROM cells_ c JOIN headers h USING (file_name)
    WHERE c.row_num > 1 AND len(list_filter(c.cells, lambda x: regexp_replace(x, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> '')) > 0
)
SELECT file_name, row_num, [coalesce(CASE WHEN list_position(header, '상품명') IS NOT NULL THEN coalesce(cells[list_position(header, '상품명')], '') END, ''), coalesce(CASE WHEN list_position(header, '상품번호') IS NOT NULL THEN coalesce(cells[list_position(header, '상품번호')], '') END, '')] AS cells
FROM data
