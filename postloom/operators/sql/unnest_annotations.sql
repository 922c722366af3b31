SELECT * EXCLUDE (id) FROM annotation_rows
