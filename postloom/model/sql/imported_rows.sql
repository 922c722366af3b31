-- Every row of the ten tables after an import of both inputs.
SELECT 'authors' AS table_name, id, NULL::BIGINT AS conversation_id, NULL::BIGINT AS ref_id,
       name AS label
FROM first_author_rows
UNION ALL SELECT DISTINCT 'authors', author_id, NULL, NULL, NULL FROM first_post_rows
          WHERE author_id NOT IN (SELECT id FROM author_rows)
UNION ALL SELECT 'conversations', id, NULL, author_id, content FROM first_post_rows
UNION ALL SELECT 'annotations', id, conversation_id, NULL, value FROM annotation_rows
UNION ALL SELECT 'links', id, conversation_id, NULL, url FROM link_rows
UNION ALL SELECT 'conversation_references', id, conversation_id, parent_id, type
          FROM reference_rows WHERE parent_id IN (SELECT id FROM post_rows)
UNION ALL SELECT 'context_annotations', id, conversation_id, context_entity_id, NULL
          FROM context_rows
UNION ALL SELECT kind, id, NULL, NULL, name FROM mention_rows WHERE is_first
UNION ALL SELECT 'conversation_hashtags', id, conversation_id, hashtag_id, NULL FROM hashtag_rows
UNION ALL SELECT 'hashtags', id, NULL, NULL, tag FROM hashtag_rows
          WHERE tag IS NULL OR id = hashtag_id
