SELECT kind, id, first(name ORDER BY seq) AS name, first(description ORDER BY seq) AS description,
       count(*) AS n_mentions, count(DISTINCT name) AS n_names
FROM (SELECT 'domain' AS kind, * FROM staged_context_domains
      UNION ALL SELECT 'entity', * FROM staged_context_entities)
GROUP BY kind, id
