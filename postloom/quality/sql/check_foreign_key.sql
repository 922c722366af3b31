SELECT author_id, count(*) AS n_rows FROM post_rows
WHERE author_id NOT IN (SELECT id FROM author_rows UNION SELECT id FROM staged_authors)
GROUP BY author_id
