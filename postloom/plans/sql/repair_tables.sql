SELECT * EXCLUDE (lacks_subject),
       lacks_subject OR conversation_id IS NOT NULL
           AND conversation_id NOT IN (SELECT id FROM posts) AS orphan
FROM repaired_rows
