-- Lines occurring more than once, identically, within an extract, with their count.
-- DuckDB query stating the expected result, over the input tables registered as views by name.
SELECT source_file, "Type", "Date", "Num", "Name", "Memo", "Account", "Amount", "merchType", "Category", "Location",
  count(*) AS occurrences
FROM ap_extract_lines
GROUP BY source_file, "Type", "Date", "Num", "Name", "Memo", "Account", "Amount", "merchType", "Category", "Location"
HAVING count(*) > 1
