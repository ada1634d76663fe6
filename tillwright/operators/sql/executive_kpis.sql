SELECT CAST(sum(line_total) AS DECIMAL(31, 2)) AS total_revenue,
       CASE WHEN count(*) > 0 THEN count(DISTINCT invoice_no) + max(CASE WHEN invoice_no IS NULL THEN 1 ELSE 0 END) END AS total_orders,
       CASE WHEN count(*) > 0 THEN count(DISTINCT customer_key) END AS unique_customers,
       coalesce(CAST(sum(line_total) AS DOUBLE) / nullif(count(DISTINCT invoice_no) + max(CASE WHEN invoice_no IS NULL THEN 1 ELSE 0 END), 0), 0.0) AS average_order_value
FROM fact_sales
