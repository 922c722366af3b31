SELECT author_id, session_no, min(created_at) AS started_at, max(created_at) AS ended_at,
       count(*) AS n_posts
FROM (SELECT *, 1 + count(*) FILTER (pause > 1800000000)
                        OVER (PARTITION BY author_id ORDER BY created_at) AS session_no
      FROM (SELECT *, epoch_us(created_at) - lag(epoch_us(created_at))
                          OVER (PARTITION BY author_id ORDER BY created_at) AS pause
            FROM posts))
GROUP BY ALL
