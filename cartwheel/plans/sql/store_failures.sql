-- Rows stored per failing staging check: its failing row count.
SELECT check_name, rows_failed AS rows_stored FROM staging_suite WHERE rows_failed > 0
