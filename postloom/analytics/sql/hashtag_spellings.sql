-- DuckDB lower-cases letter by letter, so this differs for a dotted capital I or a final sigma.
SELECT tag, first(tag) OVER (PARTITION BY folded ORDER BY n_posts DESC, tag) AS canonical,
       n_posts, group_posts
FROM (SELECT tag, lower(tag) AS folded, count(DISTINCT conversation_id) AS n_posts
      FROM staged_conversation_hashtags GROUP BY ALL)
JOIN (SELECT lower(tag) AS folded, count(DISTINCT conversation_id) AS group_posts
      FROM staged_conversation_hashtags GROUP BY ALL) USING (folded)
