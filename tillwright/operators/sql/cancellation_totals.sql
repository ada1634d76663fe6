SELECT CAST(is_cancellation AS INTEGER) AS is_cancellation, count(*) AS row_count,
       CAST(sum(line_total) AS DECIMAL(31, 2)) AS total_value
FROM clean GROUP BY is_cancellation
