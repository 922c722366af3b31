SELECT coalesce(author_id, staged_authors.id) AS author_id, username, count(posts.id) AS n_posts,
       count(*) FILTER (list_contains(types, 'retweeted')) AS n_reposts,
       count(*) FILTER (list_contains(types, 'replied_to')) AS n_replies,
       count(*) FILTER (list_contains(types, 'quoted')) AS n_quotes,
       coalesce(sum(like_count), 0)::BIGINT AS likes,
       min(created_at) AS first_at, max(created_at) AS last_at
FROM posts
LEFT JOIN (SELECT conversation_id, list(type) AS types FROM staged_conversation_references
           GROUP BY ALL) ON conversation_id = posts.id
FULL JOIN staged_authors ON staged_authors.id = author_id
GROUP BY 1, 2
