SELECT later.seq, id, min(later.seq) OVER same AS kept_seq, count(*) OVER same AS n_copies,
       concat_ws(',',
           if(later.author_id <> kept.author_id, 'author_id', NULL),
           if(later.content <> kept.content, 'content', NULL),
           if(later.possibly_sensitive <> kept.possibly_sensitive, 'possibly_sensitive', NULL),
           if(later.language <> kept.language, 'language', NULL),
           if(later.source <> kept.source, 'source', NULL),
           if(later.retweet_count IS DISTINCT FROM kept.retweet_count, 'retweet_count', NULL),
           if(later.reply_count IS DISTINCT FROM kept.reply_count, 'reply_count', NULL),
           if(later.like_count IS DISTINCT FROM kept.like_count, 'like_count', NULL),
           if(later.quote_count IS DISTINCT FROM kept.quote_count, 'quote_count', NULL),
           if(later.created_at <> kept.created_at, 'created_at', NULL)) AS changed
FROM staged_conversations later JOIN posts kept USING (id)
WINDOW same AS (PARTITION BY id)
QUALIFY later.seq > kept_seq
