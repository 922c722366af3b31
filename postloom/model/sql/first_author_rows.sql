-- The first valid line of every author id.
SELECT * FROM author_rows QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1
