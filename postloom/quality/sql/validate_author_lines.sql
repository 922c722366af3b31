SELECT seq, reason FROM judged_lines WHERE input_name = 'author_lines' AND reason IS NOT NULL
