, m AS (
    SELECT CASE WHEN upper(g.country) = upper('United Kingdom') THEN 'United Kingdom' ELSE 'Other countries' END AS market,
           CAST(sum(f.line_total) AS DECIMAL(31, 2)) AS total_revenue,
           count(DISTINCT f.customer_key) AS unique_customers
    FROM fact_sales f LEFT JOIN dim_geography g ON f.geography_key = g.geography_key GROUP BY 1
)
SELECT market, total_revenue, unique_customers,
       CASE WHEN (SELECT sum(total_revenue) FROM m) <> 0
            THEN CAST(total_revenue AS DOUBLE) / (SELECT CAST(sum(total_revenue) AS DOUBLE) FROM m) END AS revenue_share
FROM m
