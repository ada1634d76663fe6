SELECT sales_key, date_key, customer_key, product_key, geography_key, invoice_no, quantity,
       unit_price, line_total, is_cancellation
FROM fact_sales
