SELECT 'Raw staging rows' AS metric, (SELECT count(*) FROM retail_lines) AS value
UNION ALL SELECT 'Clean rows kept', (SELECT count(*) FROM clean)
UNION ALL SELECT 'Rows removed', (SELECT count(*) FROM retail_lines) - (SELECT count(*) FROM clean)
