SELECT * FROM staged_conversation_references
WHERE parent_id IN (SELECT id FROM staged_conversations)
