SELECT seq, id, name, first(name) OVER mentions AS kept_name FROM staged_context_entities
WINDOW mentions AS (PARTITION BY id ORDER BY seq) QUALIFY row_number() OVER mentions > 1
