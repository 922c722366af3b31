WITH used AS (
    SELECT tag, min(id) AS first_id, count(*) AS n_uses
    FROM staged_conversation_hashtags WHERE tag IS NOT NULL GROUP BY tag
)
SELECT id, tag, false AS is_new,
       if(id = min(id) OVER (PARTITION BY tag), coalesce(n_uses, 0), 0) AS n_uses
FROM stored_hashtags LEFT JOIN used USING (tag)
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM stored_hashtags) + row_number() OVER (ORDER BY first_id),
       tag, true, n_uses
FROM used ANTI JOIN stored_hashtags USING (tag)
