, monthly AS (
    SELECT stock_code, CAST(year(invoice_date) * 12 + month(invoice_date) - 1 AS INTEGER) AS m,
           CAST(sum(line_total) AS DOUBLE) AS revenue
    FROM sales GROUP BY ALL
),
months AS (SELECT unnest(range(min(m), max(m) + 1)) AS m FROM monthly),
series AS (
    SELECT p.stock_code, months.m, coalesce(monthly.revenue, 0) AS y
    FROM (SELECT DISTINCT stock_code FROM monthly) p CROSS JOIN months
    LEFT JOIN monthly ON monthly.stock_code IS NOT DISTINCT FROM p.stock_code AND monthly.m = months.m
),
trended AS (
    SELECT *, CASE WHEN count(*) OVER early = 12 AND count(*) OVER late = 12
                   THEN (avg(y) OVER early + avg(y) OVER late) / 2 END AS trend
    FROM series
    WINDOW early AS (PARTITION BY stock_code ORDER BY m ROWS BETWEEN 6 PRECEDING AND 5 FOLLOWING),
           late AS (PARTITION BY stock_code ORDER BY m ROWS BETWEEN 5 PRECEDING AND 6 FOLLOWING)
),
indices AS (SELECT stock_code, m % 12 AS moy, avg(y - trend) AS raw FROM trended GROUP BY ALL),
centred AS (
    SELECT stock_code, moy,
           CASE WHEN count(raw) OVER p = 12 THEN raw - avg(raw) OVER p END AS seasonal
    FROM indices WINDOW p AS (PARTITION BY stock_code)
)
SELECT t.stock_code, printf('%04d-%02d', t.m // 12, t.m % 12 + 1) AS year_month, y AS revenue, trend, seasonal,
       y - trend - seasonal AS residual
FROM trended t JOIN centred c ON c.stock_code IS NOT DISTINCT FROM t.stock_code AND c.moy = t.m % 12
