SELECT 'Missing Customer ID' AS removal_reason, count(*) FILTER (WHERE missing_customer) AS row_count FROM flagged
UNION ALL SELECT 'Zero or negative price', count(*) FILTER (WHERE p_price <= 0) FROM flagged
UNION ALL SELECT 'Unparseable quantity', count(*) FILTER (WHERE bad_quantity) FROM flagged
UNION ALL SELECT 'Unparseable date', count(*) FILTER (WHERE bad_date) FROM flagged
