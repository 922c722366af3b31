WITH daily AS (
    SELECT timezone('UTC', created_at)::DATE AS day, tag, count(DISTINCT posts.id) AS n_posts
    FROM staged_conversation_hashtags JOIN posts ON posts.id = conversation_id
    WHERE tag IS NOT NULL GROUP BY ALL
), scored AS (
    SELECT *,
           (SELECT coalesce(sum(n_posts), 0)::BIGINT FROM daily
            WHERE tag = today.tag AND day BETWEEN today.day - 7 AND today.day - 1) AS n_prior
    FROM daily today WHERE n_posts >= 2
)
SELECT day,
       (row_number() OVER (PARTITION BY day
                           ORDER BY 7 * n_posts / (7 + n_prior) DESC, n_posts DESC, tag))::INTEGER
           AS rank,
       tag, n_posts, n_prior, 7 * n_posts / (7 + n_prior) AS score
FROM scored QUALIFY rank <= 10
