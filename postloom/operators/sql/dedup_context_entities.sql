SELECT id, name, description FROM staged_context_entities
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1
