SELECT id, count(*) AS n_rows, min(seq) AS first_row
FROM staged_conversations GROUP BY id HAVING count(*) > 1
