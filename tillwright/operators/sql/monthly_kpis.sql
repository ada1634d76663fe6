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
, per AS (
    SELECT year_month, customer_key,
           count(DISTINCT invoice_no) + max(CASE WHEN invoice_no IS NULL THEN 1 ELSE 0 END) AS orders
    FROM fact_dated GROUP BY year_month, customer_key
), rate AS (
    SELECT year_month, count(*) FILTER (WHERE orders > 1) AS rep, count(*) AS n FROM per GROUP BY year_month
)
SELECT g.year_month, g.revenue AS total_revenue, CAST(g.orders AS BIGINT) AS total_orders,
       g.customers AS unique_customers, g.units AS total_units_sold,
       CASE WHEN g.revenue IS NULL THEN NULL WHEN g.orders IS NULL OR g.orders = 0 THEN 0.0 ELSE CAST(g.revenue AS DOUBLE) / CAST(g.orders AS DOUBLE) END AS average_order_value,
       CASE WHEN g.revenue IS NULL THEN NULL WHEN g.units IS NULL OR g.units = 0 THEN 0.0 ELSE CAST(g.revenue AS DOUBLE) / CAST(g.units AS DOUBLE) END AS average_unit_price,
       CASE WHEN r.rep > 0 THEN CAST(r.rep AS DOUBLE) / r.n END AS repeat_purchase_rate,
       CASE WHEN g.revenue IS NULL THEN NULL WHEN g.customers IS NULL OR g.customers = 0 THEN 0.0 ELSE CAST(g.revenue AS DOUBLE) / CAST(g.customers AS DOUBLE) END AS customer_lifetime_value
FROM grid g LEFT JOIN rate r ON r.year_month = g.year_month
