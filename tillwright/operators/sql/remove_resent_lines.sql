, per_file AS (
    SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country, line_total, is_cancellation,
           count(*) AS n
    FROM clean
    GROUP BY invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country, line_total, is_cancellation, source_file
),
kept AS (SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country, line_total, is_cancellation, max(n) AS n FROM per_file GROUP BY invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country, line_total, is_cancellation)
SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country, line_total, is_cancellation
FROM (SELECT *, unnest(range(n)) AS copy FROM kept)
