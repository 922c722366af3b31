-- The uses of tags in the post lines, each with the id of its tag's first use.
SELECT id, seq, pos, conversation_id, item ->> 'tag' AS tag,
       if(tag IS NULL, NULL, min(id) OVER (PARTITION BY tag)) AS hashtag_id
FROM child_rows WHERE table_name = 'conversation_hashtags'
