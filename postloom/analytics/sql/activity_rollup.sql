SELECT (3 - bit_count(grouping(day, language, source)))::INTEGER AS level, day, language, source,
       count(*) AS n_posts, count(DISTINCT author_id) AS n_authors,
       count(*) FILTER (possibly_sensitive) AS n_sensitive,
       coalesce(sum(like_count), 0)::BIGINT AS likes
FROM (SELECT *, timezone('UTC', created_at)::DATE AS day FROM posts)
GROUP BY ROLLUP (day, language, source) HAVING count(*) > 0
