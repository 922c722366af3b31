SELECT seq, (count(*) FILTER (length(item ->> 'expanded_url') <= 2048))::INTEGER AS n_kept,
       (count(*) - n_kept)::INTEGER AS n_dropped
FROM line_elements SEMI JOIN post_rows USING (seq)
WHERE owner = 'url' GROUP BY seq
