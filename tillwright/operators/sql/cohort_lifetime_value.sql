SELECT strftime(c.first_purchase_date, '%Y-%m') AS cohort_month, count(*) AS cohort_size,
       CAST(sum(s.rev) AS DECIMAL(31, 2)) AS revenue,
       CAST(sum(s.rev) AS DOUBLE) / count(*) AS revenue_per_customer
FROM dim_customer c LEFT JOIN (SELECT customer_key, sum(line_total) AS rev FROM fact_sales GROUP BY 1) s
  ON s.customer_key = c.customer_key
GROUP BY 1
