-- The qualifying extract with the newest stamp.
-- DuckDB query stating the expected result, over the input tables registered as views by name.
SELECT path, strptime(regexp_extract(path, '([0-9]{8}_[0-9]{6})', 1), '%Y%m%d_%H%M%S') AS snapshot_ts, size_bytes
FROM extract_listing
WHERE NOT is_dir AND regexp_full_match(path, 'AP_Analysis_Report_[0-9]{8}_[0-9]{6}\.csv')
ORDER BY snapshot_ts DESC
LIMIT 1
