SELECT id, conversation_id,
       coalesce((SELECT min(id) FROM stored_hashtags WHERE tag = uses.tag), hashtag_id)
           AS hashtag_id
FROM staged_conversation_hashtags uses
