SELECT rfm_segment, country, count(*) AS customers, CAST(sum(monetary) AS DECIMAL(38, 2)) AS monetary FROM rfm_scores GROUP BY 1, 2
