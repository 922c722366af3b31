SELECT table_name, key_value, count(*) AS n_rows, min(place) AS first_row
FROM (SELECT 'staged_conversations' AS table_name, id::VARCHAR AS key_value, seq AS place
      FROM staged_conversations
      UNION ALL SELECT 'staged_context_domains', id::VARCHAR, seq FROM staged_context_domains
      UNION ALL SELECT 'staged_context_entities', id::VARCHAR, seq FROM staged_context_entities
      UNION ALL SELECT 'staged_conversation_hashtags', tag, id FROM staged_conversation_hashtags
      UNION ALL SELECT 'stored_hashtags', tag, id FROM stored_hashtags)
WHERE key_value IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
