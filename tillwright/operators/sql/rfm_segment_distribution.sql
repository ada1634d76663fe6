, seg AS (
    SELECT rfm_segment, count(*) AS customer_count, sum(recency_days) AS r, sum(frequency) AS f,
           sum(monetary) AS m
    FROM rfm_scores GROUP BY rfm_segment
), tot AS (SELECT sum(customer_count) AS n FROM seg)
SELECT rfm_segment, customer_count,
       CAST(CAST((2 * customer_count * 1000 + tot.n) // (2 * tot.n) AS DECIMAL(38, 0)) / 10 AS DECIMAL(5, 1)) AS pct_of_customers,
       CAST(r // customer_count AS INTEGER) AS avg_recency_days,
       CAST(f // customer_count AS INTEGER) AS avg_frequency,
       CAST(CAST((2 * CAST(m * 100 AS HUGEINT) + customer_count) // (2 * customer_count) AS DECIMAL(38, 0)) / 100
            AS DECIMAL(12, 2)) AS avg_monetary
FROM seg, tot
ORDER BY avg_monetary DESC, rfm_segment
