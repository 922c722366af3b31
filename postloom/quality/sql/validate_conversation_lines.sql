SELECT seq, reason FROM judged_lines WHERE input_name = 'conversation_lines' AND reason IS NOT NULL
