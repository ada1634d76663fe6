SELECT g.country, strftime(strptime(CAST(f.date_key AS VARCHAR), '%Y%m%d'), '%Y-%m') AS year_month,
       CAST(sum(f.line_total) AS DECIMAL(31, 2)) AS revenue, count(DISTINCT f.invoice_no) AS total_orders,
       count(DISTINCT f.customer_key) AS unique_customers, CAST(sum(f.quantity) AS BIGINT) AS units
FROM fact_sales f LEFT JOIN dim_geography g ON f.geography_key = g.geography_key
GROUP BY 1, 2
