SELECT * EXCLUDE (seq, pos) FROM reference_rows WHERE parent_id IN (SELECT id FROM post_rows)
