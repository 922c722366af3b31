SELECT id, tag FROM hashtag_rows WHERE tag IS NULL OR id = hashtag_id
