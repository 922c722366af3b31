SELECT seq, TRY_CAST(regexp_extract(doc ->> 'id', '^-?[0-9]+$') AS BIGINT) AS id,
       TRY_CAST(regexp_extract(doc ->> 'author_id', '^-?[0-9]+$') AS BIGINT) AS author_id,
       TRY_CAST(regexp_extract(doc ->> '$.public_metrics.like_count', '^-?[0-9]+$') AS INTEGER)
           AS like_count,
       if(json_type(doc, '$.possibly_sensitive') = 'BOOLEAN',
          (doc ->> 'possibly_sensitive') = 'true', NULL) AS possibly_sensitive
FROM line_documents WHERE input_name = 'conversation_lines' AND doc IS NOT NULL
