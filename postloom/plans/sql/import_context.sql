SELECT bridge.* EXCLUDE (seq, pos),
       domain.name AS domain_name, domain.description AS domain_description,
       entity.name AS entity_name, entity.description AS entity_description
FROM context_rows bridge
JOIN mention_rows domain
  ON domain.id = context_domain_id AND domain.kind = 'context_domains' AND domain.is_first
JOIN mention_rows entity
  ON entity.id = context_entity_id AND entity.kind = 'context_entities' AND entity.is_first
