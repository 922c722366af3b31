SELECT seq, id FROM post_rows JOIN line_documents USING (seq)
WHERE input_name = 'conversation_lines' AND json_type(doc, '$.referenced_tweets') = 'ARRAY'
