-- The first loaded copy of every staged post.
SELECT * EXCLUDE (seq)
FROM staged_conversations
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1
