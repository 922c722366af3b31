SELECT regexp_replace(
           translate(regexp_extract(url, '^[hH][tT][tT][pP][sS]?://(?:[^/?#]*@)?([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '^www\.|:[0-9]+$', '', 'g') AS host,
       count(DISTINCT posts.id) AS n_posts, count(DISTINCT author_id) AS n_authors,
       count(DISTINCT url) AS n_urls
FROM staged_links JOIN posts ON posts.id = conversation_id
GROUP BY ALL
