, cohorts AS (
    SELECT cohort_month, max(cohort_size) AS cohort_size,
           CAST(substr(cohort_month, 1, 4) AS INTEGER) * 12 + CAST(substr(cohort_month, 6, 2) AS INTEGER) - 1 AS ci
    FROM cohort_retention GROUP BY cohort_month
)
SELECT c.cohort_month, c.cohort_size,
       CAST(coalesce(max(r.retention_rate) FILTER (WHERE r.months_since_signup = 0), CASE WHEN c.ci + 0 <= (SELECT max(month_idx) FROM customer_month_activity) THEN 0.0 END) AS DOUBLE) AS m0,
       CAST(coalesce(max(r.retention_rate) FILTER (WHERE r.months_since_signup = 1), CASE WHEN c.ci + 1 <= (SELECT max(month_idx) FROM customer_month_activity) THEN 0.0 END) AS DOUBLE) AS m1,
       CAST(coalesce(max(r.retention_rate) FILTER (WHERE r.months_since_signup = 2), CASE WHEN c.ci + 2 <= (SELECT max(month_idx) FROM customer_month_activity) THEN 0.0 END) AS DOUBLE) AS m2,
       CAST(coalesce(max(r.retention_rate) FILTER (WHERE r.months_since_signup = 3), CASE WHEN c.ci + 3 <= (SELECT max(month_idx) FROM customer_month_activity) THEN 0.0 END) AS DOUBLE) AS m3,
       CAST(coalesce(max(r.retention_rate) FILTER (WHERE r.months_since_signup = 4), CASE WHEN c.ci + 4 <= (SELECT max(month_idx) FROM customer_month_activity) THEN 0.0 END) AS DOUBLE) AS m4,
       CAST(coalesce(max(r.retention_rate) FILTER (WHERE r.months_since_signup = 5), CASE WHEN c.ci + 5 <= (SELECT max(month_idx) FROM customer_month_activity) THEN 0.0 END) AS DOUBLE) AS m5,
       CAST(coalesce(max(r.retention_rate) FILTER (WHERE r.months_since_signup = 6), CASE WHEN c.ci + 6 <= (SELECT max(month_idx) FROM customer_month_activity) THEN 0.0 END) AS DOUBLE) AS m6,
       CAST(coalesce(max(r.retention_rate) FILTER (WHERE r.months_since_signup = 7), CASE WHEN c.ci + 7 <= (SELECT max(month_idx) FROM customer_month_activity) THEN 0.0 END) AS DOUBLE) AS m7,
       CAST(coalesce(max(r.retention_rate) FILTER (WHERE r.months_since_signup = 8), CASE WHEN c.ci + 8 <= (SELECT max(month_idx) FROM customer_month_activity) THEN 0.0 END) AS DOUBLE) AS m8,
       CAST(coalesce(max(r.retention_rate) FILTER (WHERE r.months_since_signup = 9), CASE WHEN c.ci + 9 <= (SELECT max(month_idx) FROM customer_month_activity) THEN 0.0 END) AS DOUBLE) AS m9,
       CAST(coalesce(max(r.retention_rate) FILTER (WHERE r.months_since_signup = 10), CASE WHEN c.ci + 10 <= (SELECT max(month_idx) FROM customer_month_activity) THEN 0.0 END) AS DOUBLE) AS m10,
       CAST(coalesce(max(r.retention_rate) FILTER (WHERE r.months_since_signup = 11), CASE WHEN c.ci + 11 <= (SELECT max(month_idx) FROM customer_month_activity) THEN 0.0 END) AS DOUBLE) AS m11,
       CAST(coalesce(max(r.retention_rate) FILTER (WHERE r.months_since_signup = 12), CASE WHEN c.ci + 12 <= (SELECT max(month_idx) FROM customer_month_activity) THEN 0.0 END) AS DOUBLE) AS m12
FROM cohorts c JOIN cohort_retention r ON r.cohort_month = c.cohort_month
GROUP BY c.cohort_month, c.cohort_size, c.ci
