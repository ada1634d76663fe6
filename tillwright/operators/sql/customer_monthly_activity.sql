SELECT customer_id, year_month, orders, revenue,
       year_month = min(year_month) OVER (PARTITION BY customer_id) AS first_month
FROM (SELECT customer_id, strftime(invoice_date, '%Y-%m') AS year_month, count(DISTINCT invoice_no) AS orders,
             CAST(sum(line_total) AS DECIMAL(31, 2)) AS revenue
      FROM sales GROUP BY 1, 2)
