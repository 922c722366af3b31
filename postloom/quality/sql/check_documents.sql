SELECT input_name, seq, reason, line FROM judged_lines WHERE reason IS NOT NULL
