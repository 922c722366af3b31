WITH RECURSIVE parents AS (
    SELECT conversation_id, arg_min(parent_id, id) AS parent_id
    FROM staged_conversation_references SEMI JOIN post_edges USING (conversation_id, parent_id)
    WHERE type = 'replied_to' GROUP BY conversation_id
), rooted (id, root_id, depth) AS (
    SELECT id, id, 0 FROM posts WHERE id NOT IN (SELECT conversation_id FROM parents)
    UNION ALL
    SELECT conversation_id, root_id, depth + 1 FROM rooted JOIN parents ON parent_id = id
)
SELECT id AS conversation_id, root_id, depth FROM posts LEFT JOIN rooted USING (id)
