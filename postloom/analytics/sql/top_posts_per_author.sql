SELECT author_id,
       (row_number() OVER (PARTITION BY author_id ORDER BY engagement DESC, id))::INTEGER AS rank,
       id AS conversation_id, engagement
FROM (SELECT *, list_sum([0, retweet_count, reply_count, like_count, quote_count])::BIGINT
                    AS engagement
      FROM posts)
WHERE id NOT IN (SELECT conversation_id FROM staged_conversation_references
                 WHERE type = 'retweeted')
QUALIFY rank <= 3
