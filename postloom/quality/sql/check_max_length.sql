SELECT table_name, column_name, seq, pos, length(cleaned)::INTEGER AS n_chars,
       CASE WHEN owner = 'url' THEN 'drop'
            WHEN length(rtrim(cleaned, ' ')) > max_chars THEN 'reject' ELSE 'cut' END AS action
FROM (SELECT *, if(kind = 'cleaned', replace(text, chr(0), ''), text) AS cleaned FROM line_values)
JOIN (VALUES
    ('author', 'name', 'authors', 'name'),
    ('author', 'username', 'authors', 'username'),
    ('post', 'lang', 'conversations', 'language'),
    ('domain', 'name', 'context_domains', 'name'),
    ('entity', 'name', 'context_entities', 'name'),
    ('url', 'expanded_url', 'links', 'url'),
    ('reference', 'type', 'conversation_references', 'type')
) limited (owner, name, table_name, column_name) USING (owner, name)
WHERE length(cleaned) > max_chars
