SELECT rfm_segment, count(*) AS customer_count,
       CAST(sum(recency_days) // count(*) AS INTEGER) AS avg_recency,
       CAST(sum(frequency) // count(*) AS INTEGER) AS avg_frequency,
       avg(CAST(monetary AS DOUBLE)) AS avg_monetary
FROM rfm_scores GROUP BY rfm_segment ORDER BY avg_monetary DESC
