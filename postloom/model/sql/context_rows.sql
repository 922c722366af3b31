-- The staged context rows of the post lines.
SELECT id, seq, pos, conversation_id, (item ->> '$.domain.id')::BIGINT AS context_domain_id,
       (item ->> '$.entity.id')::BIGINT AS context_entity_id
FROM child_rows WHERE table_name = 'context_annotations'
