SELECT * EXCLUDE (seq, pos) FROM link_rows
