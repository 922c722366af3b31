WITH uses AS (
    SELECT *, count(*) OVER (PARTITION BY tag) AS tag_posts
    FROM (SELECT DISTINCT conversation_id, tag FROM staged_conversation_hashtags
          WHERE tag IS NOT NULL)
)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n_posts,
       count(*) * (SELECT count(DISTINCT conversation_id) FROM uses) / (a.tag_posts * b.tag_posts)
           AS lift
FROM uses a JOIN uses b ON a.conversation_id = b.conversation_id AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.tag_posts, b.tag_posts HAVING count(*) >= 2
