-- Columns added when rolling the weekly sheet to week 52.
-- DuckDB query stating the expected result, over the input tables registered as views by name.
WITH cols AS (
  SELECT column_name, CAST(column_index AS INTEGER) AS position,
    TRY_CAST(regexp_extract(lower(column_name), 'period[-_ \t\n\x0B\f\r]*([0-9]+)[-_ \t\n\x0B\f\r]+week[-_ \t\n\x0B\f\r]*([0-9]+)', 2) AS INTEGER) AS week
  FROM duckdb_columns() WHERE table_name = 'payable_weekly'
)
SELECT CAST(w - m AS INTEGER) AS step, 'period_' || (1 + len(list_filter([4, 9, 13, 17, 22, 26, 30, 35, 39, 43, 48], lambda e: e < w))) || '_week_' || w AS label,
  CAST(w AS INTEGER) AS week, CAST(1 + len(list_filter([4, 9, 13, 17, 22, 26, 30, 35, 39, 43, 48], lambda e: e < w)) AS INTEGER) AS period
FROM (SELECT max(week) AS m FROM cols), range(m + 1, 53) t(w)
