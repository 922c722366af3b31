SELECT seq, id, created_at,
       max(created_at) FILTER (NOT is_repeat)
           OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before,
       greatest(floor(epoch(latest_before)) - floor(epoch(created_at)), 0)::BIGINT AS late_seconds,
       is_repeat
FROM (SELECT *, seq > min(seq) OVER (PARTITION BY id) AS is_repeat FROM staged_conversations)
