SELECT table_name, column_name, seq, pos
FROM (SELECT input_name AS owner, seq, 0 AS pos, doc AS item FROM line_documents
      WHERE doc IS NOT NULL
      UNION ALL SELECT owner, seq, pos, item FROM line_elements)
JOIN (VALUES
    ('author_lines', '$.id', 'authors', 'id'),
    ('conversation_lines', '$.id', 'conversations', 'id'),
    ('conversation_lines', '$.author_id', 'conversations', 'author_id'),
    ('conversation_lines', '$.text', 'conversations', 'content'),
    ('conversation_lines', '$.possibly_sensitive', 'conversations', 'possibly_sensitive'),
    ('conversation_lines', '$.lang', 'conversations', 'language'),
    ('conversation_lines', '$.source', 'conversations', 'source'),
    ('conversation_lines', '$.created_at', 'conversations', 'created_at'),
    ('annotation', '$.normalized_text', 'annotations', 'value'),
    ('annotation', '$.type', 'annotations', 'type'),
    ('annotation', '$.probability', 'annotations', 'probability'),
    ('url', '$.expanded_url', 'links', 'url'),
    ('reference', '$.id', 'conversation_references', 'parent_id'),
    ('reference', '$.type', 'conversation_references', 'type'),
    ('context', '$.domain.id', 'context_annotations', 'context_domain_id'),
    ('context', '$.entity.id', 'context_annotations', 'context_entity_id'),
    ('context', '$.domain.name', 'context_domains', 'name'),
    ('context', '$.entity.name', 'context_entities', 'name')
) required (owner, path, table_name, column_name) USING (owner)
WHERE coalesce(json_type(item, path), 'NULL') = 'NULL'
