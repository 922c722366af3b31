WITH copies AS (
    SELECT *, [retweet_count, reply_count, like_count, quote_count] AS counts
    FROM (SELECT false AS is_incoming, 0 AS seq, * FROM posts
          UNION ALL SELECT true, * FROM post_rows)
)
SELECT id, first(author_id) OVER history AS author_id, first(created_at) OVER history AS created_at,
       retweet_count, reply_count, like_count, quote_count,
       CASE WHEN first(is_incoming) OVER history THEN 'inserted'
            WHEN first(counts) OVER history IS DISTINCT FROM counts THEN 'updated'
            ELSE 'unchanged' END AS action
FROM copies
WINDOW history AS (PARTITION BY id ORDER BY is_incoming, seq)
QUALIFY lead(id) OVER history IS NULL
