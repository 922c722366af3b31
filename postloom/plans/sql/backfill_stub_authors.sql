SELECT *, false AS is_stub FROM staged_authors
UNION ALL BY NAME
SELECT DISTINCT author_id AS id, true AS is_stub
FROM posts WHERE author_id NOT IN (SELECT id FROM staged_authors)
