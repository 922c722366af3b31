SELECT * EXCLUDE (seq, pos) FROM annotation_rows
