SELECT context_domain_id,
       (row_number() OVER (PARTITION BY context_domain_id
                           ORDER BY n_posts DESC, context_entity_id))::INTEGER AS rank,
       (SELECT arg_min(name, seq) FROM staged_context_domains WHERE id = context_domain_id)
           AS domain_name,
       context_entity_id,
       (SELECT arg_min(name, seq) FROM staged_context_entities WHERE id = context_entity_id)
           AS entity_name,
       n_posts, n_posts / domain_posts AS share
FROM (SELECT context_domain_id, context_entity_id, count(DISTINCT conversation_id) AS n_posts
      FROM staged_context_annotations GROUP BY ALL)
JOIN (SELECT context_domain_id, count(DISTINCT conversation_id) AS domain_posts
      FROM staged_context_annotations GROUP BY ALL) USING (context_domain_id)
QUALIFY rank <= 5
