SELECT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country,
       count(*) AS occurrences, count(DISTINCT source_file) AS files
FROM retail_lines
GROUP BY invoice, stock_code, description, quantity, invoice_date, price, customer_id, country
HAVING count(*) > 1
