WITH shares AS (
    SELECT DISTINCT url, author_id, epoch_us(created_at) AS micros
    FROM staged_links JOIN posts ON posts.id = conversation_id
)
SELECT a.author_id AS author_a, b.author_id AS author_b, count(DISTINCT a.url) AS n_urls,
       min(abs(a.micros - b.micros)) // 1000000 AS min_gap_seconds
FROM shares a JOIN shares b ON a.url = b.url AND a.author_id < b.author_id
WHERE abs(a.micros - b.micros) <= 60000000
GROUP BY ALL HAVING count(DISTINCT a.url) >= 2
