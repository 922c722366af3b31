SELECT * EXCLUDE (id) FROM reference_rows
