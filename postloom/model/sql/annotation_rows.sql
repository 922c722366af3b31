-- The staged annotations of the post lines.
SELECT id, seq, pos, conversation_id, item ->> 'normalized_text' AS value, item ->> 'type' AS type,
       (item ->> 'probability')::DECIMAL(4, 3) AS probability
FROM child_rows WHERE table_name = 'annotations'
