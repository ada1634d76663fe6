SELECT customer_key, customer_id, country, recency_days, frequency, monetary, r_score, f_score,
       m_score, rfm_combined, rfm_avg, rfm_segment
FROM rfm_scores
