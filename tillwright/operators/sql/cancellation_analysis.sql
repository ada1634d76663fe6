SELECT CAST(is_cancellation AS INTEGER) AS is_cancellation, count(*) AS row_count,
       count(DISTINCT invoice_no) AS order_count,
       CAST(sum(line_total) AS DECIMAL(31, 2)) AS total_value,
       avg(CAST(line_total AS DOUBLE)) AS avg_value
FROM clean GROUP BY is_cancellation
