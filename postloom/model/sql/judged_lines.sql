-- Every line with its first fault as reason, which is null if the line is valid.
WITH faults AS (
    SELECT input_name, seq, min(CASE
        WHEN found IS NULL THEN if(presence = 'optional', NULL, 1)
        WHEN found = 'NULL' THEN if(presence = 'required', 2, NULL)
        WHEN NOT CASE kind
            WHEN 'id' THEN TRY_CAST(regexp_extract(text, '^-?[0-9]+$') AS BIGINT) IS NOT NULL
            WHEN 'count' THEN TRY_CAST(regexp_extract(text, '^-?[0-9]+$') AS INTEGER) IS NOT NULL
            WHEN 'instant' THEN text SIMILAR TO '\d{4}-\d\d-\d\dT[0-9:.]+(Z|[+-][0-9:]+)'
                AND TRY_CAST(text AS TIMESTAMPTZ) IS NOT NULL
            WHEN 'probability' THEN found <> 'VARCHAR'
                AND coalesce(abs(TRY_CAST(text AS DECIMAL(38, 3))) < 10, false)
            ELSE kind IN ('text', 'cleaned', found) END THEN 3
        WHEN is_stored AND kind = 'text' AND contains(text, chr(0)) THEN 4
        WHEN is_stored AND length(rtrim(replace(text, chr(0), ''), ' ')) > max_chars THEN 5
    END) AS fault
    FROM line_values
    GROUP BY ALL
)
SELECT * EXCLUDE (fault),
       if(doc IS NULL, 'malformed',
          ['missing_key', 'null_value', 'bad_value', 'nul_char', 'too_long'][fault]) AS reason
FROM line_documents LEFT JOIN faults USING (input_name, seq)
