SELECT * EXCLUDE (seq), seq IS NOT NULL AS filled
FROM (SELECT author_id AS id FROM posts EXCEPT SELECT id FROM staged_authors)
LEFT JOIN first_author_rows USING (id)
