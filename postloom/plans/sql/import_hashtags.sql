SELECT id, conversation_id, hashtag_id, tag FROM hashtag_rows
