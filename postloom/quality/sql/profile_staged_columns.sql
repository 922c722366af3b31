WITH records (table_name, record) AS (
    SELECT 'staged_authors', to_json(t) FROM staged_authors t
    UNION ALL SELECT 'staged_conversations', to_json(t) FROM staged_conversations t
    UNION ALL SELECT 'staged_annotations', to_json(t) FROM staged_annotations t
    UNION ALL SELECT 'staged_links', to_json(t) FROM staged_links t
    UNION ALL SELECT 'staged_conversation_references', to_json(t)
              FROM staged_conversation_references t
    UNION ALL SELECT 'staged_context_annotations', to_json(t) FROM staged_context_annotations t
    UNION ALL SELECT 'staged_context_domains', to_json(t) FROM staged_context_domains t
    UNION ALL SELECT 'staged_context_entities', to_json(t) FROM staged_context_entities t
    UNION ALL SELECT 'staged_conversation_hashtags', to_json(t) FROM staged_conversation_hashtags t
)
SELECT table_name, column_name, count(record) AS n_rows,
       count(record) - count(record ->> column_name) AS n_null,
       count(DISTINCT record ->> column_name) AS n_distinct,
       (max(length(record ->> column_name)) FILTER (data_type = 'VARCHAR'))::INTEGER AS max_chars
FROM information_schema.columns LEFT JOIN records USING (table_name)
WHERE starts_with(table_name, 'staged_')
GROUP BY ALL
