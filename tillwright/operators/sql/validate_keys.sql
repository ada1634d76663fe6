SELECT 'dim_date' AS table_name, count(*) FILTER (WHERE date_key IS NULL) AS null_keys,
       (SELECT count(*) FROM (SELECT date_key FROM dim_date WHERE date_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS duplicate_keys FROM dim_date
UNION ALL SELECT 'dim_customer', count(*) FILTER (WHERE customer_key IS NULL),
       (SELECT count(*) FROM (SELECT customer_key FROM dim_customer WHERE customer_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) FROM dim_customer
UNION ALL SELECT 'dim_product', count(*) FILTER (WHERE product_key IS NULL),
       (SELECT count(*) FROM (SELECT product_key FROM dim_product WHERE product_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) FROM dim_product
UNION ALL SELECT 'dim_geography', count(*) FILTER (WHERE geography_key IS NULL),
       (SELECT count(*) FROM (SELECT geography_key FROM dim_geography WHERE geography_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) FROM dim_geography
UNION ALL SELECT 'fact_sales', count(*) FILTER (WHERE sales_key IS NULL),
       (SELECT count(*) FROM (SELECT sales_key FROM fact_sales WHERE sales_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) FROM fact_sales
