WITH offered (table_name) AS (
    SELECT 'authors' FROM author_rows
    UNION ALL SELECT 'conversations' FROM post_rows
    UNION ALL SELECT table_name FROM child_rows WHERE table_name <> 'links'
    UNION ALL SELECT 'links' FROM line_elements SEMI JOIN post_rows USING (seq) WHERE owner = 'url'
    UNION ALL SELECT kind FROM mention_rows
    UNION ALL SELECT 'hashtags' FROM hashtag_rows
), sizes AS (
    SELECT table_name,
           (SELECT count(*) FROM offered WHERE table_name = target.table_name) AS n_offered,
           count(id) FILTER (table_name = 'authors' AND label IS NULL) AS n_added,
           count(id) AS n_loaded
    FROM table_names target LEFT JOIN imported_rows USING (table_name)
    GROUP BY table_name
)
SELECT table_name, n_offered, n_offered + n_added - n_loaded AS n_dropped, n_added, n_loaded
FROM sizes
