SELECT g.customer_key, c.customer_id, c.country,
       g.purchase_days, g.last_purchase_day, g.median_gap_days,
       CAST(date_diff('day', g.last_purchase_day, l.latest_day) AS INTEGER) AS days_since_last,
       date_diff('day', g.last_purchase_day, l.latest_day) / g.median_gap_days AS overdue_ratio
FROM (SELECT customer_key, count(*) AS purchase_days, max(d) AS last_purchase_day,
             CAST(median(gap) AS DOUBLE) AS median_gap_days
      FROM (SELECT customer_key, d, date_diff('day', lag(d) OVER (PARTITION BY customer_key ORDER BY d), d) AS gap
            FROM (SELECT DISTINCT customer_key, CAST(strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE) AS d
                  FROM fact_sales))
      GROUP BY customer_key
      HAVING count(*) >= 3) g
CROSS JOIN (SELECT CAST(strptime(CAST(max(date_key) AS VARCHAR), '%Y%m%d') AS DATE) AS latest_day FROM fact_sales) l
JOIN dim_customer c ON c.customer_key = g.customer_key
WHERE date_diff('day', g.last_purchase_day, l.latest_day) > 3 * g.median_gap_days
