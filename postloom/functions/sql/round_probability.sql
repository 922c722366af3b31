SELECT seq, pos, TRY_CAST(TRY_CAST((item -> 'probability')::VARCHAR AS DECIMAL(38, 3))
                          AS DECIMAL(4, 3)) AS probability
FROM line_elements WHERE owner = 'annotation'
