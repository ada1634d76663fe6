SELECT d.country,
       CAST(sum(f.line_total) AS DOUBLE) / (SELECT CAST(sum(line_total) AS DOUBLE) FROM fact_sales) AS revenue_pct_of_grand_total
FROM dim_geography d LEFT JOIN fact_dated f ON f.geography_key = d.geography_key
GROUP BY d.geography_key, d.country
