-- Ten warehouse template fields from each file's first present candidate column.
WITH cells_ AS (SELECT DISTINCT file_name, row_num, cells FROM export_cells),
headers AS (SELECT file_name, cells AS header FROM cells_ WHERE row_num = 1),
data AS (
    SELECT c.file_name, c.row_num, c.cells, h.header FROM cells_ c JOIN headers h USING (file_name)
    WHERE c.row_num > 1 AND len(list_filter(c.cells, lambda x: regexp_replace(x, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> '')) > 0
)
SELECT file_name, row_num,
       CASE WHEN list_position(header, '주문번호') IS NOT NULL THEN coalesce(cells[list_position(header, '주문번호')], '') ELSE NULL END AS order_no,
       CASE WHEN list_position(header, '수령자명') IS NOT NULL THEN coalesce(cells[list_position(header, '수령자명')], '') ELSE CASE WHEN list_position(header, '주문자명') IS NOT NULL THEN coalesce(cells[list_position(header, '주문자명')], '') ELSE NULL END END AS name,
       CASE WHEN list_position(header, '수령자연락처') IS NOT NULL THEN coalesce(cells[list_position(header, '수령자연락처')], '') ELSE CASE WHEN list_position(header, '주문자연락처') IS NOT NULL THEN coalesce(cells[list_position(header, '주문자연락처')], '') ELSE NULL END END AS phone,
       CASE WHEN list_position(header, '우편번호') IS NOT NULL THEN coalesce(cells[list_position(header, '우편번호')], '') ELSE NULL END AS zip_code,
       CASE WHEN list_position(header, '주소') IS NOT NULL THEN coalesce(cells[list_position(header, '주소')], '') ELSE NULL END AS address,
       CASE WHEN list_position(header, '실결제금액') IS NOT NULL THEN coalesce(cells[list_position(header, '실결제금액')], '') ELSE CASE WHEN list_position(header, '주문금액') IS NOT NULL THEN coalesce(cells[list_position(header, '주문금액')], '') ELSE NULL END END AS order_amount,
       CASE WHEN list_position(header, '주문일시') IS NOT NULL THEN coalesce(cells[list_position(header, '주문일시')], '') ELSE CASE WHEN list_position(header, '결제일시') IS NOT NULL THEN coalesce(cells[list_position(header, '결제일시')], '') ELSE NULL END END AS order_date,
       CASE WHEN list_position(header, '즉시할인가') IS NOT NULL THEN coalesce(cells[list_position(header, '즉시할인가')], '') ELSE CASE WHEN list_position(header, '공급가') IS NOT NULL THEN coalesce(cells[list_position(header, '공급가')], '') ELSE NULL END END AS item_price,
       CASE WHEN list_position(header, '수량') IS NOT NULL THEN coalesce(cells[list_position(header, '수량')], '') ELSE NULL END AS quantity,
       CASE WHEN list_position(header, '배송메모') IS NOT NULL THEN coalesce(cells[list_position(header, '배송메모')], '') ELSE CASE WHEN list_position(header, '업무메시지') IS NOT NULL THEN coalesce(cells[list_position(header, '업무메시지')], '') ELSE NULL END END AS memo
FROM data
