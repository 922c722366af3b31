SELECT seq, id, row_number() OVER (ORDER BY seq) AS serial_id FROM staged_conversations
