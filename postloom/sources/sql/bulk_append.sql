SELECT id, conversation_id, NULL::BIGINT AS hashtag_id, tag FROM staged_conversation_hashtags
