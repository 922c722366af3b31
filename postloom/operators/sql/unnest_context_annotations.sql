SELECT * EXCLUDE (id) FROM context_rows
