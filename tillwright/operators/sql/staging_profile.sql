SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE p_missing_customer) AS missing_customer_id,
       count(*) FILTER (WHERE upper(substr(invoice, 1, 1)) = 'C') AS cancellations,
       count(*) FILTER (WHERE p_price <= 0) AS zero_or_negative_price,
       count(*) FILTER (WHERE p_quantity < 0) AS negative_quantity
FROM parsed
