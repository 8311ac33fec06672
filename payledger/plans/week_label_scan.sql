-- Columns of the weekly sheet with their position and week.
-- DuckDB query stating the expected result, over the input tables registered as views by name.
WITH cols AS (
  SELECT column_name, CAST(column_index AS INTEGER) AS position,
    TRY_CAST(regexp_extract(lower(column_name), 'period[-_ \t\n\x0B\f\r]*([0-9]+)[-_ \t\n\x0B\f\r]+week[-_ \t\n\x0B\f\r]*([0-9]+)', 2) AS INTEGER) AS week
  FROM duckdb_columns() WHERE table_name = 'payable_weekly'
)
SELECT column_name, position, week FROM cols
