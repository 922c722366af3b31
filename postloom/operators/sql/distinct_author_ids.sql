SELECT author_id, count(*) AS n_rows
FROM posts WHERE author_id NOT IN (SELECT id FROM staged_authors) GROUP BY author_id
