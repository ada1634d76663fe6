SELECT stock_code, strftime(invoice_date, '%Y-%m') AS year_month,
       CAST(sum(line_total) AS DECIMAL(31, 2)) AS revenue, CAST(sum(quantity) AS BIGINT) AS units,
       count(DISTINCT invoice_no) AS orders
FROM sales GROUP BY 1, 2
