, bought AS (
    SELECT DISTINCT invoice_no, stock_code FROM sales WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL
),
orders AS (SELECT count(DISTINCT invoice_no) AS n FROM bought),
products AS (SELECT stock_code, count(*) AS orders FROM bought GROUP BY stock_code),
pairs AS (
    SELECT a.stock_code AS product_a, b.stock_code AS product_b, count(*) AS orders_together
    FROM bought a JOIN bought b ON a.invoice_no = b.invoice_no AND a.stock_code < b.stock_code
    GROUP BY a.stock_code, b.stock_code
)
SELECT
    product_a, product_b, orders_together,
    CAST(orders_together AS DOUBLE) / n AS support,
    CAST(orders_together AS DOUBLE) / a.orders AS confidence_a_to_b,
    CAST(orders_together AS DOUBLE) / b.orders AS confidence_b_to_a,
    CAST(orders_together AS DOUBLE) * n / (CAST(a.orders AS DOUBLE) * b.orders) AS lift
FROM pairs
JOIN products a ON product_a = a.stock_code
JOIN products b ON product_b = b.stock_code
CROSS JOIN orders
WHERE orders_together * 100 >= n
