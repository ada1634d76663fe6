SELECT count(*) AS total_rows,
       count(DISTINCT invoice_no) AS total_orders,
       count(DISTINCT customer_id) AS unique_customers,
       count(DISTINCT stock_code) AS unique_products,
       count(DISTINCT upper(country)) AS unique_countries,
       min(invoice_date) AS earliest_date,
       max(invoice_date) AS latest_date,
       CAST(sum(line_total) AS DECIMAL(31, 2)) AS total_revenue,
       avg(CAST(line_total AS DOUBLE)) AS avg_line_total,
       count(*) FILTER (WHERE is_cancellation = 1) AS cancellation_rows,
       count(*) FILTER (WHERE is_cancellation = 0) AS valid_sale_rows
FROM clean
