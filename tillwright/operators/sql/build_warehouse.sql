SELECT 'clean_transactions' AS table_name, count(*) AS row_count FROM clean
UNION ALL SELECT 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer
UNION ALL SELECT 'dim_product', count(*) FROM dim_product
UNION ALL SELECT 'dim_geography', count(*) FROM dim_geography
UNION ALL SELECT 'fact_sales', count(*) FROM fact_sales
