SELECT id, author_id FROM posts WHERE author_id NOT IN (SELECT id FROM staged_authors)
