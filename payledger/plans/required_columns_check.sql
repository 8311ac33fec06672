-- Required ledger columns, who needs them and whether present (case-sensitive).
-- DuckDB query stating the expected result, over the input tables registered as views by name.
SELECT r.column_name, r.needed_by, r.column_name IN (SELECT column_name FROM (DESCRIBE ap_extract_lines)) AS present
FROM (VALUES ('Amount', 'both'), ('merchType', 'filter'), ('Category', 'filter'), ('Date', 'totals'),
             ('Account', 'totals'), ('Type', 'totals'), ('Name', 'totals')) r(column_name, needed_by)
