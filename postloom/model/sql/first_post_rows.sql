-- The first valid line of every post id.
SELECT * FROM post_rows QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1
