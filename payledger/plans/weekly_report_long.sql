-- Non-null week cells of the weekly sheet, one row each.
-- DuckDB query stating the expected result, over the input tables registered as views by name.
SELECT "Vendor", label, TRY_CAST(regexp_extract(lower(label), 'period[-_ \t\n\x0B\f\r]*([0-9]+)[-_ \t\n\x0B\f\r]+week[-_ \t\n\x0B\f\r]*([0-9]+)', 2) AS INTEGER) AS week, value
FROM (UNPIVOT payable_weekly ON COLUMNS(* EXCLUDE ("Vendor", "Notes", ytd_total)) INTO NAME label VALUE value)
