SELECT customer_key, customer_id, first_purchase_date, last_purchase_date, country FROM dim_customer
