SELECT seq, doc ->> '$.public_metrics.retweet_count' AS retweet_count,
       doc ->> '$.public_metrics.reply_count' AS reply_count,
       doc ->> '$.public_metrics.like_count' AS like_count,
       doc ->> '$.public_metrics.quote_count' AS quote_count
FROM line_documents WHERE input_name = 'conversation_lines' AND doc IS NOT NULL
