-- Every line of both inputs; doc is null unless the line is one JSON object.
SELECT input_name, seq, line,
       row_number() OVER (PARTITION BY input_name ORDER BY seq) AS line_no,
       CASE WHEN json_type(TRY_CAST(line AS JSON)) = 'OBJECT' THEN TRY_CAST(line AS JSON) END AS doc
FROM (SELECT 'author_lines' AS input_name, * FROM author_lines
      UNION ALL SELECT 'conversation_lines', * FROM conversation_lines)
