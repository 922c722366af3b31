-- The stored elements of every valid post line, numbered per table.
SELECT CASE owner WHEN 'context' THEN 'context_annotations' WHEN 'url' THEN 'links'
                  WHEN 'annotation' THEN 'annotations' WHEN 'hashtag' THEN 'conversation_hashtags'
                  ELSE 'conversation_references' END AS table_name,
       row_number() OVER (PARTITION BY owner ORDER BY seq, pos) AS id,
       post_rows.id AS conversation_id, seq,
       (row_number() OVER (PARTITION BY owner, seq ORDER BY pos))::INTEGER AS pos, item
FROM line_elements JOIN post_rows USING (seq)
WHERE owner <> 'url' OR length(item ->> 'expanded_url') <= 2048
