SELECT id, tag FROM staged_conversation_hashtags
QUALIFY tag IS NULL OR id = min(id) OVER (PARTITION BY tag)
