, months AS (
    SELECT DISTINCT year * 12 + month_num - 1 AS m, year, quarter, month_num FROM dim_date
),
periods AS (
    SELECT year, quarter, month_num, min(m) AS first_m, max(m) AS last_m
    FROM months GROUP BY GROUPING SETS ((year, quarter, month_num), (year, quarter), (year), ())
),
places AS (
    SELECT region, country FROM dim_geography
    UNION SELECT region, NULL FROM dim_geography
    UNION SELECT NULL, NULL
),
sold AS (
    SELECT f.*, f.date_key // 10000 * 12 + f.date_key // 100 % 100 - 1 AS m, g.region, g.country
    FROM fact_sales f LEFT JOIN dim_geography g ON f.geography_key = g.geography_key
    WHERE f.date_key BETWEEN 20090101 AND 20121231
),
placed AS (
    SELECT p.region AS p_region, p.country AS p_country, s.*
    FROM places p JOIN sold s ON (p.region IS NULL OR p.region = s.region) AND (p.country IS NULL OR p.country = s.country)
),
current_sales AS (
    SELECT p_region, p_country, year, quarter, month_num,
           CAST(sum(line_total) AS DECIMAL(31, 2)) AS total_revenue,
           count(DISTINCT invoice_no) + max(CASE WHEN invoice_no IS NULL THEN 1 ELSE 0 END) AS total_orders,
           count(DISTINCT customer_key) AS unique_customers
    FROM placed JOIN periods ON m BETWEEN first_m AND last_m GROUP BY ALL
),
earlier_sales AS (
    SELECT p_region, p_country, year, quarter, month_num, CAST(sum(line_total) AS DECIMAL(31, 2)) AS revenue_previous_year
    FROM placed JOIN periods ON m + 12 BETWEEN first_m AND last_m GROUP BY ALL
),
customer_periods AS (
    SELECT p_region, p_country, year, quarter, month_num, customer_key,
           bool_or(m = last_m) AS bought, bool_or(m < first_m) AS known
    FROM placed JOIN periods ON m BETWEEN first_m - 12 AND last_m GROUP BY ALL
),
newcomers AS (
    SELECT p_region, p_country, year, quarter, month_num, count(*) AS new_customers
    FROM customer_periods WHERE bought AND NOT known GROUP BY ALL
)
SELECT
    p.region, p.country, t.year, t.quarter, t.month_num, c.total_revenue, CAST(c.total_orders AS BIGINT) AS total_orders,
    c.unique_customers, e.revenue_previous_year,
    CASE WHEN c.total_revenue IS NULL AND e.revenue_previous_year IS NULL THEN NULL
         WHEN e.revenue_previous_year IS NULL OR e.revenue_previous_year = 0 THEN 0
         ELSE (CAST(coalesce(c.total_revenue, 0) AS DOUBLE) - e.revenue_previous_year) / e.revenue_previous_year
    END AS revenue_yoy_growth,
    n.new_customers
FROM places p CROSS JOIN periods t
LEFT JOIN current_sales c ON (c.p_region, c.p_country, c.year, c.quarter, c.month_num)
    IS NOT DISTINCT FROM (p.region, p.country, t.year, t.quarter, t.month_num)
LEFT JOIN earlier_sales e ON (e.p_region, e.p_country, e.year, e.quarter, e.month_num)
    IS NOT DISTINCT FROM (p.region, p.country, t.year, t.quarter, t.month_num)
LEFT JOIN newcomers n ON (n.p_region, n.p_country, n.year, n.quarter, n.month_num)
    IS NOT DISTINCT FROM (p.region, p.country, t.year, t.quarter, t.month_num)
