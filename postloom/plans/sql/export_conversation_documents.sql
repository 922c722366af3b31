WITH children (name, conversation_id, id, value) AS (
    SELECT 'tags', conversation_id, id, tag FROM staged_conversation_hashtags
    UNION ALL SELECT 'urls', conversation_id, id, url FROM staged_links
    UNION ALL SELECT 'values', conversation_id, id, value FROM staged_annotations
    UNION ALL SELECT 'entities', conversation_id, id, context_entity_id::VARCHAR
              FROM staged_context_annotations
    UNION ALL SELECT 'parents', conversation_id, id, parent_id::VARCHAR
              FROM staged_conversation_references
), firsts AS (
    SELECT name AS kind, conversation_id, value, min(id) AS place
    FROM children WHERE value IS NOT NULL GROUP BY ALL
)
SELECT posts.id, username, content, created_at,
       coalesce(list(value ORDER BY place) FILTER (kind = 'tags'), []) AS tags,
       coalesce(list(value ORDER BY place) FILTER (kind = 'urls'), []) AS urls,
       coalesce(list(value ORDER BY place) FILTER (kind = 'values'), []) AS annotation_values,
       coalesce(list(value ORDER BY place) FILTER (kind = 'entities'), [])::BIGINT[] AS entity_ids,
       coalesce(list(value ORDER BY place) FILTER (kind = 'parents'), [])::BIGINT[] AS parent_ids
FROM posts
LEFT JOIN staged_authors ON staged_authors.id = author_id
LEFT JOIN firsts ON conversation_id = posts.id
GROUP BY ALL
