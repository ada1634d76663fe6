SELECT count(*) AS total_rows, count(DISTINCT invoice_no) AS total_orders,
       count(DISTINCT customer_key) AS total_customers,
       CAST(sum(line_total) AS DECIMAL(31, 2)) AS total_revenue,
       min(date_key) AS min_date, max(date_key) AS max_date
FROM fact_sales
