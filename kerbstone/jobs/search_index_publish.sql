-- For a session that names no search service.
SELECT table_name AS index_name, row_count AS documents, 'bulk_files' AS delivery
FROM {{refresh_all_reports}}
