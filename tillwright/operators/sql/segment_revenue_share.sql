SELECT r.rfm_segment,
       CASE WHEN (SELECT sum(line_total) FROM fact_dated) = 0 THEN 0.0 ELSE
       CAST(sum(f.line_total) AS DOUBLE) / (SELECT CAST(sum(line_total) AS DOUBLE) FROM fact_dated) END AS segment_revenue_share
FROM rfm_scores r JOIN fact_dated f ON f.customer_key = r.customer_key
GROUP BY r.rfm_segment
