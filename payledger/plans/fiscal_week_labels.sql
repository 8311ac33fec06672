-- Every week of each fiscal year with period, label and dates.
-- DuckDB query stating the expected result, over the input tables registered as views by name.
SELECT fiscal_year, CAST(week AS INTEGER) AS week, CAST(1 + len(list_filter([4, 9, 13, 17, 22, 26, 30, 35, 39, 43, 48], lambda e: e < week)) AS INTEGER) AS period,
  'Period ' || (1 + len(list_filter([4, 9, 13, 17, 22, 26, 30, 35, 39, 43, 48], lambda e: e < week))) || '- Week ' || week AS label,
  CAST(start_date + CAST(7 * (week - 1) AS INTEGER) AS DATE) AS week_start, CAST(start_date + CAST(7 * (week - 1) + 6 AS INTEGER) AS DATE) AS week_end
FROM fiscal_years, range(1, week_count + 1) t(week)
