SELECT 'annotations' AS table_name, min(id) AS id, conversation_id, count(*) AS n_rows
FROM staged_annotations GROUP BY conversation_id, value, type, probability
UNION ALL SELECT 'links', min(id), conversation_id, count(*)
FROM staged_links GROUP BY conversation_id, url, title, description
UNION ALL SELECT 'conversation_references', min(id), conversation_id, count(*)
FROM staged_conversation_references GROUP BY conversation_id, parent_id, type
UNION ALL SELECT 'context_annotations', min(id), conversation_id, count(*)
FROM staged_context_annotations GROUP BY conversation_id, context_domain_id, context_entity_id
UNION ALL SELECT 'conversation_hashtags', min(id), conversation_id, count(*)
FROM staged_conversation_hashtags GROUP BY conversation_id, hashtag_id, tag
