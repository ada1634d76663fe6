SELECT CAST(year AS INTEGER) AS year, count(DISTINCT invoice_no) AS orders,
       count(DISTINCT customer_key) AS customers, CAST(sum(line_total) AS DECIMAL(31, 2)) AS revenue
FROM fact_dated GROUP BY year ORDER BY year
