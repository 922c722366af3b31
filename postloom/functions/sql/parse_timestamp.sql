SELECT seq, doc ->> 'created_at' AS created_at,
       TRY_CAST(regexp_extract(created_at, '^\d{4}-\d\d-\d\dT[0-9:.]+(Z|[+-][0-9:]+)$')
                AS TIMESTAMPTZ) AS instant
FROM line_documents WHERE input_name = 'conversation_lines' AND doc IS NOT NULL
