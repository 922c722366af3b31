SELECT username, count(*) AS n_rows, min(id) AS first_row
FROM staged_authors WHERE username IS NOT NULL
GROUP BY username HAVING count(*) > 1
