SELECT id, name, description FROM staged_context_entities
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1
UNION ALL
SELECT id, name, description FROM mention_rows ANTI JOIN staged_context_entities USING (id)
WHERE kind = 'context_entities' AND is_first
