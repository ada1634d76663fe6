SELECT (SELECT count(*) FROM retail_lines) AS original_rows,
       (SELECT count(*) FROM clean) AS clean_rows,
       (SELECT count(*) FROM retail_lines) - (SELECT count(*) FROM clean) AS removed_rows
