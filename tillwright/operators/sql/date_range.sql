SELECT min(invoice_date) AS earliest_date, max(invoice_date) AS latest_date FROM clean
