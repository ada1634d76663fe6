SELECT 'DimDate' AS table_name, count(*) AS rows FROM dim_date
UNION ALL SELECT 'DimCustomer', count(*) FROM dim_customer
UNION ALL SELECT 'DimProduct', count(*) FROM dim_product
UNION ALL SELECT 'DimGeography', count(*) FROM dim_geography
UNION ALL SELECT 'FactSales', count(*) FROM fact_sales
