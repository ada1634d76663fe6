SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price,
       customer_id, country, line_total, is_cancellation
FROM clean
