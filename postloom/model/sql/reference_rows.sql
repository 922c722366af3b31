-- The staged references of the post lines.
SELECT id, seq, pos, conversation_id, (item ->> 'id')::BIGINT AS parent_id,
       left(item ->> 'type', 20) AS type
FROM child_rows WHERE table_name = 'conversation_references'
