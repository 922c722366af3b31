SELECT table_name, count(id) AS row_count, min(id) AS min_id, max(id) AS max_id
FROM table_names LEFT JOIN (
    SELECT 'authors' AS table_name, id FROM staged_authors
    UNION ALL SELECT 'conversations', id FROM staged_conversations
    UNION ALL SELECT 'annotations', id FROM staged_annotations
    UNION ALL SELECT 'links', id FROM staged_links
    UNION ALL SELECT 'conversation_references', id FROM staged_conversation_references
    UNION ALL SELECT 'context_annotations', id FROM staged_context_annotations
    UNION ALL SELECT 'context_domains', id FROM staged_context_domains
    UNION ALL SELECT 'context_entities', id FROM staged_context_entities
    UNION ALL SELECT 'conversation_hashtags', id FROM staged_conversation_hashtags
) USING (table_name)
WHERE table_name <> 'hashtags' GROUP BY table_name
