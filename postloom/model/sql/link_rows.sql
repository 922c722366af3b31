-- The staged links of the post lines.
SELECT id, seq, pos, conversation_id, item ->> 'expanded_url' AS url, item ->> 'title' AS title,
       item ->> 'description' AS description
FROM child_rows WHERE table_name = 'links'
