SELECT *, 'stored' AS origin FROM staged_authors
UNION ALL
SELECT * EXCLUDE (seq), 'inserted' FROM first_author_rows ANTI JOIN staged_authors USING (id)
