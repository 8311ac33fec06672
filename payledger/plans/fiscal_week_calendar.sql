-- Every day of the fiscal years with year, week, period and label.
-- DuckDB query stating the expected result, over the input tables registered as views by name.
WITH d AS (
  SELECT CAST(day AS DATE) AS day, fiscal_year, CAST(1 + (CAST(day AS DATE) - start_date) // 7 AS INTEGER) AS fiscal_week
  FROM fiscal_years, generate_series(CAST(start_date AS TIMESTAMP), CAST(start_date + 7 * week_count - 1 AS TIMESTAMP), INTERVAL 1 DAY) t(day)
)
SELECT day, fiscal_year, fiscal_week, CAST(1 + len(list_filter([4, 9, 13, 17, 22, 26, 30, 35, 39, 43, 48], lambda e: e < fiscal_week)) AS INTEGER) AS fiscal_period,
  'Period ' || (1 + len(list_filter([4, 9, 13, 17, 22, 26, 30, 35, 39, 43, 48], lambda e: e < fiscal_week))) || '- Week ' || fiscal_week AS week_label
FROM d
