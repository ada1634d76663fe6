, orders AS (
    SELECT invoice_no, CAST(sum(line_total) AS DOUBLE) AS order_value, count(DISTINCT stock_code) AS size
    FROM sales WHERE invoice_no IS NOT NULL GROUP BY invoice_no
),
sized AS (SELECT *, avg(order_value) OVER (PARTITION BY size) AS usual FROM orders),
held AS (SELECT DISTINCT invoice_no, stock_code FROM sales WHERE stock_code IS NOT NULL AND invoice_no IS NOT NULL),
per_product AS (
    SELECT stock_code, count(*) AS orders_with, avg(order_value) AS avg_value_with, sum(order_value) AS value_with,
           avg(usual) AS expected_value
    FROM held JOIN sized USING (invoice_no) GROUP BY stock_code
)
SELECT
    stock_code, orders_with, avg_value_with,
    CASE WHEN n > orders_with THEN (all_value - value_with) / (n - orders_with) END AS avg_value_without,
    expected_value,
    CASE WHEN expected_value <> 0 THEN avg_value_with / expected_value END AS value_ratio
FROM per_product CROSS JOIN (SELECT count(*) AS n, sum(order_value) AS all_value FROM orders)
