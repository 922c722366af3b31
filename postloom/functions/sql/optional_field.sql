SELECT seq, pos, item ->> 'title' AS title, item ->> 'description' AS description
FROM line_elements WHERE owner = 'url'
