SELECT year_quarter, CAST(sum(line_total) AS DECIMAL(31, 2)) AS revenue FROM fact_dated GROUP BY year_quarter
