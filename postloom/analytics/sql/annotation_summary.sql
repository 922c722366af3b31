SELECT type, value, count(*) AS n_posts, count(DISTINCT author_id) AS n_authors,
       avg(probability) AS mean_probability, min(created_at) AS first_at
FROM (SELECT type, value, conversation_id AS id, max(probability) AS probability
      FROM staged_annotations GROUP BY type, value, conversation_id)
JOIN posts USING (id)
GROUP BY type, value
