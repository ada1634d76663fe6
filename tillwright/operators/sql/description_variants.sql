SELECT stock_code, variant_count, spelling AS chosen_description,
       CAST(described_lines AS BIGINT) AS described_lines, lines AS chosen_lines
FROM product_choice WHERE pick = 1 AND variant_count >= 2
