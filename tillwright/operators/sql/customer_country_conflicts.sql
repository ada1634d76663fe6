, spelled AS (
    SELECT customer_id, upper(country) AS u, min(country) AS c FROM sales WHERE country IS NOT NULL GROUP BY 1, 2
)
SELECT customer_id, count(*) AS country_count, list(c ORDER BY u) AS countries,
       first(c ORDER BY u, c) AS chosen_country
FROM spelled GROUP BY customer_id HAVING count(*) >= 2
