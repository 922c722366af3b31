SELECT table_name, count(id) AS row_count, min(id) AS min_id, max(id) AS max_id
FROM table_names LEFT JOIN (
    SELECT table_name, id FROM child_rows
    UNION ALL SELECT 'conversations', id FROM post_rows
    UNION ALL SELECT kind, id FROM mention_rows
) USING (table_name)
WHERE table_name NOT IN ('authors', 'hashtags') GROUP BY table_name
