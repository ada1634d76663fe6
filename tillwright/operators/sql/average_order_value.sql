, months AS (SELECT DISTINCT year_month, CAST(year AS INTEGER) * 12 + CAST(month_num AS INTEGER) - 1 AS m FROM dim_date),
month_totals AS (
    SELECT year_month,
           CAST(sum(line_total) AS DECIMAL(31, 2)) AS revenue,
           count(DISTINCT invoice_no) + max(CASE WHEN invoice_no IS NULL THEN 1 ELSE 0 END) AS orders,
           count(DISTINCT customer_key) AS customers,
           CAST(sum(quantity) AS BIGINT) AS units
    FROM fact_dated GROUP BY year_month
),
grid AS (
    SELECT mo.year_month, mo.m, t.revenue, t.orders, t.customers, t.units,
           p.revenue AS prev_month, y.revenue AS prev_year
    FROM months mo
    LEFT JOIN month_totals t ON t.year_month = mo.year_month
    LEFT JOIN months pm ON pm.m = mo.m - 1 LEFT JOIN month_totals p ON p.year_month = pm.year_month
    LEFT JOIN months py ON py.m = mo.m - 12 LEFT JOIN month_totals y ON y.year_month = py.year_month
)
SELECT year_month, CASE WHEN revenue IS NULL THEN NULL WHEN orders IS NULL OR orders = 0 THEN 0.0 ELSE CAST(revenue AS DOUBLE) / CAST(orders AS DOUBLE) END AS average_order_value FROM grid
