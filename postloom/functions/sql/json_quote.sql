SELECT * FROM quoted_descriptions
