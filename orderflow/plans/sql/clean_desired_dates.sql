-- Distinct desired dates with their ISO form where they parse.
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
SELECT desired_date, coalesce(strftime(TRY_CAST(
            regexp_extract(replace(replace(regexp_replace(coalesce(desired_date, ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '''', ''), '"', ''), '^([0-9]{4})(?:-([0-9]{1,2})-([0-9]{1,2})|/([0-9]{1,2})/([0-9]{1,2})|\. ?([0-9]{1,2})\. ?([0-9]{1,2})|년([0-9]{1,2})월([0-9]{1,2})일)$', 1) || '-' ||
            lpad(coalesce(nullif(regexp_extract(replace(replace(regexp_replace(coalesce(desired_date, ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '''', ''), '"', ''), '^([0-9]{4})(?:-([0-9]{1,2})-([0-9]{1,2})|/([0-9]{1,2})/([0-9]{1,2})|\. ?([0-9]{1,2})\. ?([0-9]{1,2})|년([0-9]{1,2})월([0-9]{1,2})일)$', 2), ''), nullif(regexp_extract(replace(replace(regexp_replace(coalesce(desired_date, ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '''', ''), '"', ''), '^([0-9]{4})(?:-([0-9]{1,2})-([0-9]{1,2})|/([0-9]{1,2})/([0-9]{1,2})|\. ?([0-9]{1,2})\. ?([0-9]{1,2})|년([0-9]{1,2})월([0-9]{1,2})일)$', 4), ''), nullif(regexp_extract(replace(replace(regexp_replace(coalesce(desired_date, ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '''', ''), '"', ''), '^([0-9]{4})(?:-([0-9]{1,2})-([0-9]{1,2})|/([0-9]{1,2})/([0-9]{1,2})|\. ?([0-9]{1,2})\. ?([0-9]{1,2})|년([0-9]{1,2})월([0-9]{1,2})일)$', 6), ''), regexp_extract(replace(replace(regexp_replace(coalesce(desired_date, ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '''', ''), '"', ''), '^([0-9]{4})(?:-([0-9]{1,2})-([0-9]{1,2})|/([0-9]{1,2})/([0-9]{1,2})|\. ?([0-9]{1,2})\. ?([0-9]{1,2})|년([0-9]{1,2})월([0-9]{1,2})일)$', 8)), 2, '0') || '-' ||
            lpad(coalesce(nullif(regexp_extract(replace(replace(regexp_replace(coalesce(desired_date, ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '''', ''), '"', ''), '^([0-9]{4})(?:-([0-9]{1,2})-([0-9]{1,2})|/([0-9]{1,2})/([0-9]{1,2})|\. ?([0-9]{1,2})\. ?([0-9]{1,2})|년([0-9]{1,2})월([0-9]{1,2})일)$', 3), ''), nullif(regexp_extract(replace(replace(regexp_replace(coalesce(desired_date, ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '''', ''), '"', ''), '^([0-9]{4})(?:-([0-9]{1,2})-([0-9]{1,2})|/([0-9]{1,2})/([0-9]{1,2})|\. ?([0-9]{1,2})\. ?([0-9]{1,2})|년([0-9]{1,2})월([0-9]{1,2})일)$', 5), ''), nullif(regexp_extract(replace(replace(regexp_replace(coalesce(desired_date, ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '''', ''), '"', ''), '^([0-9]{4})(?:-([0-9]{1,2})-([0-9]{1,2})|/([0-9]{1,2})/([0-9]{1,2})|\. ?([0-9]{1,2})\. ?([0-9]{1,2})|년([0-9]{1,2})월([0-9]{1,2})일)$', 7), ''), regexp_extract(replace(replace(regexp_replace(coalesce(desired_date, ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '''', ''), '"', ''), '^([0-9]{4})(?:-([0-9]{1,2})-([0-9]{1,2})|/([0-9]{1,2})/([0-9]{1,2})|\. ?([0-9]{1,2})\. ?([0-9]{1,2})|년([0-9]{1,2})월([0-9]{1,2})일)$', 9)), 2, '0')
        AS DATE), '%Y-%m-%d'), replace(replace(regexp_replace(coalesce(desired_date, ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '''', ''), '"', '')) AS clean_date FROM (SELECT DISTINCT desired_date FROM named)
