SELECT strftime(first_purchase_date, '%Y-%m') AS cohort_month, count(*) AS first_time_customers FROM dim_customer GROUP BY 1
