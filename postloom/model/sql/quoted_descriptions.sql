-- Every author description as a JSON literal, escaped character by character.
SELECT seq, coalesce('"' || array_to_string([
    CASE WHEN c IN ('"', '\') THEN '\' || c
         WHEN unicode(c) IN (8, 9, 10, 12, 13) THEN '\' || 'btn fr'[unicode(c) - 7]
         WHEN unicode(c) BETWEEN 0 AND 31 THEN printf('\u%04x', unicode(c))
         ELSE c END
    FOR c IN regexp_extract_all(doc ->> 'description', '(?s).')], '') || '"', 'null') AS description
FROM line_documents
WHERE input_name = 'author_lines' AND doc IS NOT NULL
