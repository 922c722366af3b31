SELECT (row_number() OVER (ORDER BY n_posts DESC, tag))::INTEGER AS rank, *
FROM (SELECT hashtag_id, tag, count(DISTINCT conversation_id) AS n_posts
      FROM hashtag_rows WHERE tag IS NOT NULL GROUP BY ALL)
QUALIFY rank <= 10
