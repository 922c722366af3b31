SELECT input_name, coalesce(reason, 'valid') AS outcome, count(*) AS n_lines, min(seq) AS first_seq,
       (SELECT count(reason) = 0 FROM judged_lines) AS published
FROM judged_lines
GROUP BY input_name, reason
