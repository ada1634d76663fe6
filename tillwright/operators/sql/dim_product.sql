SELECT product_key, stock_code, description, avg_unit_price FROM dim_product
