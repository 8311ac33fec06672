-- Lines whose merchandise type is exactly Merch.
-- DuckDB query stating the expected result, over the input tables registered as views by name.
SELECT source_file, "Type", "Date", "Num", "Name", "Memo", "Account", "Amount", "merchType", "Category", "Location"
FROM ap_extract_lines WHERE coalesce("merchType", '') = 'Merch'
