WITH profiles AS (
    SELECT *, to_json((name, username, description, follower_count, following_count, tweet_count,
                       listed_count)) AS profile
    FROM (SELECT * FROM staged_authors UNION ALL BY NAME SELECT * FROM author_rows)
), changed AS (
    SELECT * EXCLUDE (profile) FROM profiles
    QUALIFY profile IS DISTINCT FROM lag(profile) OVER (PARTITION BY id ORDER BY seq NULLS FIRST)
)
SELECT id, row_number() OVER own AS version, * EXCLUDE (id, seq),
       seq AS from_seq, lead(seq) OVER own AS to_seq
FROM changed WINDOW own AS (PARTITION BY id ORDER BY seq NULLS FIRST)
