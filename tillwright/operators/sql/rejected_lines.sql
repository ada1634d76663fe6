SELECT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country,
       source_file, missing_customer, bad_price, bad_quantity, bad_date
FROM flagged
WHERE missing_customer OR bad_price OR bad_quantity OR bad_date
