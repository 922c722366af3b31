-- Every row of the ten tables after the repair of the staged ones.
WITH uses AS (
    SELECT id, conversation_id, tag,
           if(tag IS NULL, NULL, min(id) OVER (PARTITION BY tag)) AS hashtag_id
    FROM staged_conversation_hashtags
), repaired (table_name, id, conversation_id, ref_id, label, lacks_subject) AS (
    SELECT 'authors', id, NULL::BIGINT, NULL::BIGINT, name, false FROM staged_authors
    UNION ALL SELECT DISTINCT 'authors', author_id, NULL, NULL, NULL, false FROM posts
              WHERE author_id NOT IN (SELECT id FROM staged_authors)
    UNION ALL SELECT 'conversations', id, NULL, author_id, content, false FROM posts
    UNION ALL SELECT 'annotations', id, conversation_id, NULL, value, false FROM staged_annotations
    UNION ALL SELECT 'links', id, conversation_id, NULL, url, false FROM staged_links
    UNION ALL SELECT 'conversation_references', id, conversation_id, parent_id, type, false
              FROM staged_conversation_references WHERE parent_id IN (SELECT id FROM posts)
    UNION ALL SELECT 'context_annotations', id, conversation_id, context_entity_id, NULL,
                     context_domain_id NOT IN (SELECT id FROM staged_context_domains)
                     OR context_entity_id NOT IN (SELECT id FROM staged_context_entities)
              FROM staged_context_annotations
    UNION ALL SELECT 'context_domains', id, NULL, NULL, arg_min(name, seq), false
              FROM staged_context_domains GROUP BY id
    UNION ALL SELECT 'context_entities', id, NULL, NULL, arg_min(name, seq), false
              FROM staged_context_entities GROUP BY id
    UNION ALL SELECT 'conversation_hashtags', id, conversation_id, hashtag_id, NULL, false FROM uses
    UNION ALL SELECT 'hashtags', id, NULL, NULL, tag, false FROM uses
              WHERE tag IS NULL OR id = hashtag_id
)
SELECT * FROM repaired
