-- Every key that an object in a line should have, with its rule and what is there.
WITH rules (owner, name, presence, kind, max_chars) AS (VALUES
    ('author', 'id', 'required', 'id', NULL),
    ('author', 'name', 'required', 'cleaned', 255),
    ('author', 'username', 'nullable', 'text', 255),
    ('author', 'description', 'nullable', 'cleaned', NULL),
    ('author', 'public_metrics', 'required', 'OBJECT', NULL),
    ('author metrics', 'followers_count', 'nullable', 'count', NULL),
    ('author metrics', 'following_count', 'nullable', 'count', NULL),
    ('author metrics', 'tweet_count', 'nullable', 'count', NULL),
    ('author metrics', 'listed_count', 'nullable', 'count', NULL),
    ('post', 'id', 'required', 'id', NULL),
    ('post', 'author_id', 'required', 'id', NULL),
    ('post', 'text', 'required', 'text', NULL),
    ('post', 'possibly_sensitive', 'required', 'BOOLEAN', NULL),
    ('post', 'lang', 'required', 'text', 3),
    ('post', 'source', 'required', 'text', NULL),
    ('post', 'created_at', 'required', 'instant', NULL),
    ('post', 'public_metrics', 'required', 'OBJECT', NULL),
    ('post', 'context_annotations', 'optional', 'ARRAY', NULL),
    ('post', 'entities', 'optional', 'OBJECT', NULL),
    ('post', 'referenced_tweets', 'optional', 'ARRAY', NULL),
    ('post metrics', 'retweet_count', 'nullable', 'count', NULL),
    ('post metrics', 'reply_count', 'nullable', 'count', NULL),
    ('post metrics', 'like_count', 'nullable', 'count', NULL),
    ('post metrics', 'quote_count', 'nullable', 'count', NULL),
    ('post entities', 'hashtags', 'optional', 'ARRAY', NULL),
    ('post entities', 'annotations', 'optional', 'ARRAY', NULL),
    ('post entities', 'urls', 'optional', 'ARRAY', NULL),
    ('context', 'domain', 'required', 'OBJECT', NULL),
    ('context', 'entity', 'required', 'OBJECT', NULL),
    ('domain', 'id', 'required', 'id', NULL),
    ('domain', 'name', 'required', 'text', 255),
    ('domain', 'description', 'optional', 'text', NULL),
    ('entity', 'id', 'required', 'id', NULL),
    ('entity', 'name', 'required', 'text', 255),
    ('entity', 'description', 'optional', 'text', NULL),
    ('hashtag', 'tag', 'nullable', 'text', NULL),
    ('annotation', 'normalized_text', 'required', 'text', NULL),
    ('annotation', 'type', 'required', 'text', NULL),
    ('annotation', 'probability', 'required', 'probability', NULL),
    ('url', 'expanded_url', 'required', 'text', 2048),
    ('url', 'title', 'optional', 'text', NULL),
    ('url', 'description', 'optional', 'text', NULL),
    ('reference', 'id', 'required', 'id', NULL),
    ('reference', 'type', 'required', 'text', 20)
), roots AS (
    SELECT input_name, seq, if(input_name = 'author_lines', 'author', 'post') AS owner, doc
    FROM line_documents
), objects AS (
    SELECT input_name, seq, 0 AS pos, owner, doc AS item FROM roots
    UNION ALL SELECT input_name, seq, 0, owner || ' metrics', doc -> 'public_metrics' FROM roots
    UNION ALL SELECT input_name, seq, 0, owner || ' entities', doc -> 'entities' FROM roots
    UNION ALL SELECT 'conversation_lines', seq, pos, owner, item FROM line_elements
    UNION ALL SELECT 'conversation_lines', seq, pos, unnest(['domain', 'entity']),
                     unnest([item -> 'domain', item -> 'entity'])
              FROM line_elements WHERE owner = 'context'
)
SELECT input_name, seq, pos, rules.*,
       json_type(item, '$.' || name) AS found,
       json_extract_string(item, '$.' || name) AS text,
       owner <> 'url' OR length(item ->> 'expanded_url') <= 2048 AS is_stored
FROM objects JOIN rules USING (owner)
WHERE json_type(item) = 'OBJECT'
