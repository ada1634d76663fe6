SELECT year_month, revenue, total_orders, unique_customers,
       CASE WHEN prev > 0 THEN (CAST(revenue AS DOUBLE) - CAST(prev AS DOUBLE)) / CAST(prev AS DOUBLE) * 100 END AS mom_growth_pct
FROM (
    SELECT year_month, CAST(sum(line_total) AS DECIMAL(31, 2)) AS revenue,
           count(DISTINCT invoice_no) AS total_orders, count(DISTINCT customer_key) AS unique_customers,
           lag(CAST(sum(line_total) AS DECIMAL(31, 2))) OVER (ORDER BY year_month) AS prev
    FROM fact_dated GROUP BY year_month
) ORDER BY year_month
