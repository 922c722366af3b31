SELECT parent_id, count(*) AS n_references, count(DISTINCT conversation_id) AS n_posts,
       min(id) AS first_reference_id, parent_id IN (SELECT id FROM post_rows) AS in_delivery
FROM staged_conversation_references
WHERE parent_id NOT IN (SELECT id FROM staged_conversations)
GROUP BY parent_id
