, dated AS (
    SELECT *, strftime(invoice_date, '%Y-%m') AS month FROM sales
),
per_product AS (
    SELECT
        stock_code,
        coalesce(sum(line_total) FILTER (WHERE month <= '2010-11'), 0) AS rb,
        coalesce(sum(line_total) FILTER (WHERE month > '2010-11'), 0) AS ra,
        coalesce(sum(quantity) FILTER (WHERE month <= '2010-11'), 0) AS ub,
        coalesce(sum(quantity) FILTER (WHERE month > '2010-11'), 0) AS ua
    FROM dated WHERE month BETWEEN '2009-12' AND '2011-11'
    GROUP BY stock_code
),
exact AS (
    SELECT *, CAST(ra * 100 AS HUGEINT) * ub - CAST(rb * 100 AS HUGEINT) * ua AS numerator FROM per_product
),
priced AS (
    SELECT *,
        CASE WHEN ub > 0 AND ua > 0
             THEN sign(numerator) * CAST((2 * abs(numerator) + ub) // (2 * ub) AS DECIMAL(36, 0)) / 100
             ELSE 0 END AS pe
    FROM exact
)
SELECT
    stock_code,
    CAST(rb AS DECIMAL(31, 2)) AS revenue_before, CAST(ra AS DECIMAL(31, 2)) AS revenue_after,
    CAST(ub AS BIGINT) AS units_before, CAST(ua AS BIGINT) AS units_after,
    CAST(ra - rb AS DECIMAL(31, 2)) AS revenue_change,
    CAST(pe AS DECIMAL(31, 2)) AS price_effect,
    CAST(ra - rb AS DECIMAL(31, 2)) - CAST(pe AS DECIMAL(31, 2)) AS volume_effect,
    CASE WHEN total <> 0 THEN CAST(ra - rb AS DOUBLE) / total END AS growth_contribution
FROM priced CROSS JOIN (SELECT CAST(sum(rb) AS DOUBLE) AS total FROM per_product)
