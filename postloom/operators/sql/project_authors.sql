SELECT * EXCLUDE (seq), seq FROM author_rows
