-- The distinct staged references between two different posts.
SELECT DISTINCT conversation_id, parent_id, type,
       child.author_id, child.created_at,
       parent.author_id AS parent_author_id, parent.created_at AS parent_created_at
FROM staged_conversation_references
JOIN posts child ON child.id = conversation_id
JOIN posts parent ON parent.id = parent_id
WHERE conversation_id <> parent_id
