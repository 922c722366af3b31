SELECT id, tag FROM staged_conversation_hashtags
