SELECT day, type, len(delays) AS n_references, len([d FOR d IN delays IF d < 0]) AS n_negative,
       delays[(len(delays) + 1) // 2] AS median_seconds,
       delays[(9 * len(delays) + 9) // 10] AS p90_seconds
FROM (SELECT timezone('UTC', parent_created_at)::DATE AS day, type,
             list_sort(list((floor(epoch(created_at)) - floor(epoch(parent_created_at)))::BIGINT))
                 AS delays
      FROM post_edges GROUP BY ALL)
