-- Lines whose category is Home Services ignoring case and outer space.
-- DuckDB query stating the expected result, over the input tables registered as views by name.
SELECT source_file, "Type", "Date", "Num", "Name", "Memo", "Account", "Amount", "merchType", "Category", "Location"
FROM ap_extract_lines WHERE lower(regexp_replace(coalesce("Category", ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) = 'home services'
