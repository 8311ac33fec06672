-- The week the weekly sheet rolls forward to.
-- DuckDB query stating the expected result, over the input tables registered as views by name.
WITH cols AS (
  SELECT column_name, CAST(column_index AS INTEGER) AS position,
    TRY_CAST(regexp_extract(lower(column_name), 'period[-_ \t\n\x0B\f\r]*([0-9]+)[-_ \t\n\x0B\f\r]+week[-_ \t\n\x0B\f\r]*([0-9]+)', 2) AS INTEGER) AS week
  FROM duckdb_columns() WHERE table_name = 'payable_weekly'
)
SELECT max(week) AS last_week, max(week) + 1 AS next_week, CAST(1 + len(list_filter([4, 9, 13, 17, 22, 26, 30, 35, 39, 43, 48], lambda e: e < max(week) + 1)) AS INTEGER) AS period,
  'period_' || (1 + len(list_filter([4, 9, 13, 17, 22, 26, 30, 35, 39, 43, 48], lambda e: e < max(week) + 1))) || '_week_' || (max(week) + 1) AS label
FROM cols
