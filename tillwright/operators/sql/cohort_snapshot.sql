SELECT cohort_month,
       max(active_customers) FILTER (WHERE months_since_signup = 0) AS starting_size,
       max(retention_rate) FILTER (WHERE months_since_signup = 1) AS month_1_retention,
       max(retention_rate) FILTER (WHERE months_since_signup = 3) AS month_3_retention,
       max(retention_rate) FILTER (WHERE months_since_signup = 6) AS month_6_retention
FROM cohort_retention GROUP BY cohort_month ORDER BY cohort_month LIMIT 10
