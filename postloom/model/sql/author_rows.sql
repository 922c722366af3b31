-- The stored values of every valid author line.
SELECT seq, (doc ->> 'id')::BIGINT AS id,
       left(replace(doc ->> 'name', chr(0), ''), 255) AS name,
       left(doc ->> 'username', 255) AS username, description,
       (doc ->> '$.public_metrics.followers_count')::INTEGER AS follower_count,
       (doc ->> '$.public_metrics.following_count')::INTEGER AS following_count,
       (doc ->> '$.public_metrics.tweet_count')::INTEGER AS tweet_count,
       (doc ->> '$.public_metrics.listed_count')::INTEGER AS listed_count
FROM judged_lines JOIN quoted_descriptions USING (seq)
WHERE input_name = 'author_lines' AND reason IS NULL
