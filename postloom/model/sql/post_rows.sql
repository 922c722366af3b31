-- The stored values of every valid post line.
SELECT seq, (doc ->> 'id')::BIGINT AS id, (doc ->> 'author_id')::BIGINT AS author_id,
       doc ->> 'text' AS content, (doc ->> 'possibly_sensitive')::BOOLEAN AS possibly_sensitive,
       left(doc ->> 'lang', 3) AS language, doc ->> 'source' AS source,
       (doc ->> '$.public_metrics.retweet_count')::INTEGER AS retweet_count,
       (doc ->> '$.public_metrics.reply_count')::INTEGER AS reply_count,
       (doc ->> '$.public_metrics.like_count')::INTEGER AS like_count,
       (doc ->> '$.public_metrics.quote_count')::INTEGER AS quote_count,
       (doc ->> 'created_at')::TIMESTAMPTZ AS created_at
FROM judged_lines
WHERE input_name = 'conversation_lines' AND reason IS NULL
