SELECT seq, replace(doc ->> 'name', chr(0), '') AS name,
       (length(doc ->> 'name') - length(name))::INTEGER AS n_removed
FROM line_documents WHERE input_name = 'author_lines' AND doc IS NOT NULL
