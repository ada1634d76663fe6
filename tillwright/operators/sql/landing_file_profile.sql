SELECT source_file,
       CAST(strptime(regexp_extract(source_file, '([0-9]{8})', 1), '%Y%m%d') AS DATE) AS file_day,
       count(*) AS line_count,
       count(DISTINCT upper(rtrim(invoice))) AS invoices,
       count(*) FILTER (WHERE NOT (missing_customer OR bad_price OR bad_quantity OR bad_date)) AS clean_lines,
       min(p_time) AS earliest_invoice_date, max(p_time) AS latest_invoice_date,
       count(*) FILTER (WHERE CAST(p_time AS DATE) < CAST(strptime(regexp_extract(source_file, '([0-9]{8})', 1), '%Y%m%d') AS DATE) - 1) AS late_lines
FROM flagged GROUP BY source_file
