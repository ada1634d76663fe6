SELECT d.country,
       CASE WHEN count(f.customer_key) > 0 THEN CAST(sum(f.line_total) AS DOUBLE) / count(DISTINCT f.customer_key) END AS customer_lifetime_value
FROM dim_geography d LEFT JOIN fact_dated f ON f.geography_key = d.geography_key
GROUP BY d.geography_key, d.country
