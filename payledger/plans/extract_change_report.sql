-- Lines new, gone or changed between last week's extract and the newest one.
-- DuckDB query stating the expected result, over the input tables registered as views by name.
WITH ext AS (
  SELECT path, strptime(regexp_extract(path, '([0-9]{8}_[0-9]{6})', 1), '%Y%m%d_%H%M%S') AS ts
  FROM extract_listing
  WHERE NOT is_dir AND regexp_full_match(path, 'AP_Analysis_Report_[0-9]{8}_[0-9]{6}\.csv')
), newest AS (
  SELECT path, ts FROM ext ORDER BY ts DESC LIMIT 1
), older AS (
  SELECT ext.path FROM ext, newest WHERE ext.ts <= newest.ts - INTERVAL 7 DAY ORDER BY ext.ts DESC LIMIT 1
), pair AS (
  SELECT l.*, l.source_file = (SELECT path FROM newest) AS is_new,
    coalesce(CASE WHEN regexp_full_match(replace(replace(replace(replace(regexp_replace("Amount", '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '$', ''), ',', ''), ')', ''), '(', '-'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
      THEN TRY_CAST(replace(replace(replace(replace(regexp_replace("Amount", '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '$', ''), ',', ''), ')', ''), '(', '-') AS DECIMAL(28,6)) END,
      CAST(0 AS DECIMAL(28,6))) AS amount_value
  FROM ap_extract_lines l
  WHERE l.source_file IN (SELECT path FROM newest UNION ALL SELECT path FROM older)
), compared AS (
  SELECT "Type", "Date", "Num", "Name", "Memo", "Account", "merchType", "Category", "Location",
    count(*) FILTER (WHERE NOT is_new) AS old_lines,
    count(*) FILTER (WHERE is_new) AS new_lines,
    coalesce(sum(amount_value) FILTER (WHERE NOT is_new), 0)::DECIMAL(38,6) AS old_amount,
    coalesce(sum(amount_value) FILTER (WHERE is_new), 0)::DECIMAL(38,6) AS new_amount,
    CASE WHEN regexp_full_match(regexp_replace("Date", '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?') THEN TRY_CAST(regexp_extract(regexp_replace("Date", '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?$', 3) || '-' || regexp_extract(regexp_replace("Date", '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?$', 1) || '-' || regexp_extract(regexp_replace("Date", '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?$', 2) AS DATE)
         WHEN regexp_full_match(regexp_replace("Date", '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?') THEN TRY_CAST(regexp_extract(regexp_replace("Date", '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?$', 1) || '-' || regexp_extract(regexp_replace("Date", '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?$', 2) || '-' || regexp_extract(regexp_replace("Date", '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?$', 3) AS DATE) END AS posting_date
  FROM pair
  GROUP BY "Type", "Date", "Num", "Name", "Memo", "Account", "merchType", "Category", "Location"
)
SELECT * FROM (
  SELECT * EXCLUDE (posting_date), CASE WHEN old_lines = 0 AND posting_date < (SELECT min(posting_date) FROM compared WHERE old_lines > 0) THEN 'earlier' WHEN old_lines = 0 THEN 'new' WHEN new_lines = 0 THEN 'gone'
                 WHEN old_lines <> new_lines OR old_amount <> new_amount THEN 'changed' END AS status
  FROM compared
) WHERE status IS NOT NULL
