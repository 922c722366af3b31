SELECT input_name, (doc ->> 'id')::BIGINT AS id, count(*) AS n_rows, min(seq) AS first_row
FROM judged_lines WHERE reason IS NULL
GROUP BY ALL HAVING count(*) > 1
