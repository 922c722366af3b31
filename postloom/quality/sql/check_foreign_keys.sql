WITH referring (table_name, column_name, missing_id, parent) AS (
    SELECT 'staged_conversations', 'author_id', author_id, 'author' FROM staged_conversations
    UNION ALL SELECT 'staged_annotations', 'conversation_id', conversation_id, 'post'
              FROM staged_annotations
    UNION ALL SELECT 'staged_links', 'conversation_id', conversation_id, 'post' FROM staged_links
    UNION ALL SELECT 'staged_conversation_references', unnest(['conversation_id', 'parent_id']),
                     unnest([conversation_id, parent_id]), 'post'
              FROM staged_conversation_references
    UNION ALL SELECT 'staged_context_annotations',
                     unnest(['conversation_id', 'context_domain_id', 'context_entity_id']),
                     unnest([conversation_id, context_domain_id, context_entity_id]),
                     unnest(['post', 'domain', 'entity'])
              FROM staged_context_annotations
    UNION ALL SELECT 'staged_conversation_hashtags', unnest(['conversation_id', 'hashtag_id']),
                     unnest([conversation_id, hashtag_id]), unnest(['post', 'hashtag'])
              FROM staged_conversation_hashtags
), parents (parent, missing_id) AS (
    SELECT 'author', id FROM staged_authors
    UNION SELECT 'post', id FROM staged_conversations
    UNION SELECT 'domain', id FROM staged_context_domains
    UNION SELECT 'entity', id FROM staged_context_entities
    UNION SELECT 'hashtag', id FROM stored_hashtags
)
SELECT table_name, column_name, missing_id, count(*) AS n_rows
FROM referring ANTI JOIN parents USING (parent, missing_id)
WHERE missing_id IS NOT NULL
GROUP BY ALL
