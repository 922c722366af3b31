SELECT * EXCLUDE (seq), seq FROM post_rows
