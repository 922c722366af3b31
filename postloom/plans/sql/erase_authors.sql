WITH named AS (
    SELECT author_id AS id FROM erasure_requests WHERE author_id IS NOT NULL
), erased AS (
    SELECT id FROM posts WHERE author_id IN (SELECT id FROM named)
)
SELECT * EXCLUDE (lacks_subject) FROM repaired_rows
WHERE (table_name = 'authors' AND id IN (SELECT id FROM named)
       OR table_name = 'conversations' AND id IN (SELECT id FROM erased)
       OR table_name = 'conversation_references' AND ref_id IN (SELECT id FROM erased)
       OR conversation_id IN (SELECT id FROM erased)) IS NOT TRUE
