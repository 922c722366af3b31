SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS week_no,
       count(DISTINCT author_id) AS n_authors,
       n_authors / first(n_authors) OVER (PARTITION BY cohort_week ORDER BY week) AS share
FROM (SELECT author_id, date_trunc('week', timezone('UTC', created_at))::DATE AS week,
             min(week) OVER (PARTITION BY author_id) AS cohort_week
      FROM posts)
GROUP BY cohort_week, week
