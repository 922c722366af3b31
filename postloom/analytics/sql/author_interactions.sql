SELECT author_id AS from_author, parent_author_id AS to_author, count(*) AS n_references,
       count(*) FILTER (type = 'retweeted') AS n_reposts,
       count(*) FILTER (type = 'replied_to') AS n_replies,
       count(*) FILTER (type = 'quoted') AS n_quotes,
       EXISTS (SELECT 1 FROM post_edges back
               WHERE back.author_id = forth.parent_author_id
                 AND back.parent_author_id = forth.author_id) AS mutual
FROM post_edges forth
WHERE author_id <> parent_author_id
GROUP BY author_id, parent_author_id
