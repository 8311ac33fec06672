-- The weekly sheet with the next week's column appended, empty.
-- DuckDB query stating the expected result, over the input tables registered as views by name.
SELECT *, CAST(NULL AS DECIMAL(38,6)) AS period_7_week_29 FROM payable_weekly
