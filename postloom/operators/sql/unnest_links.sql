SELECT * EXCLUDE (id) FROM link_rows
