SELECT sales_key, date_key, customer_key, product_key, geography_key, invoice_no, quantity,
       unit_price, line_total, is_cancellation, CAST(date_key // 100 AS INTEGER) AS month_key
FROM fact_sales
