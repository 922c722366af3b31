SELECT timezone('UTC', created_at)::DATE AS day, count(*) AS n_posts,
       count(DISTINCT author_id) AS n_authors, min(id) AS min_id, max(id) AS max_id
FROM posts GROUP BY ALL
