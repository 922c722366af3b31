SELECT * EXCLUDE (id, hashtag_id) FROM hashtag_rows
