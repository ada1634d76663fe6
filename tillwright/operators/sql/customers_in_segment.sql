SELECT rfm_segment, count(*) AS customers_in_segment FROM rfm_scores GROUP BY rfm_segment
