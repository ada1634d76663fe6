SELECT strftime(strptime(CAST(f.date_key AS VARCHAR), '%Y%m%d'), '%Y-%m') AS year_month,
       CAST(coalesce(sum(f.line_total) FILTER (WHERE strftime(strptime(CAST(f.date_key AS VARCHAR), '%Y%m%d'), '%Y-%m') = strftime(c.first_purchase_date, '%Y-%m')), 0) AS DECIMAL(31, 2)) AS new_revenue,
       CAST(coalesce(sum(f.line_total) FILTER (WHERE NOT coalesce(strftime(strptime(CAST(f.date_key AS VARCHAR), '%Y%m%d'), '%Y-%m') = strftime(c.first_purchase_date, '%Y-%m'), false)), 0) AS DECIMAL(31, 2)) AS returning_revenue,
       count(DISTINCT f.customer_key) FILTER (WHERE strftime(strptime(CAST(f.date_key AS VARCHAR), '%Y%m%d'), '%Y-%m') = strftime(c.first_purchase_date, '%Y-%m')) AS new_customers_count,
       count(DISTINCT f.customer_key) FILTER (WHERE NOT coalesce(strftime(strptime(CAST(f.date_key AS VARCHAR), '%Y%m%d'), '%Y-%m') = strftime(c.first_purchase_date, '%Y-%m'), false)) AS returning_customers_count
FROM fact_sales f LEFT JOIN dim_customer c ON f.customer_key = c.customer_key
GROUP BY 1
