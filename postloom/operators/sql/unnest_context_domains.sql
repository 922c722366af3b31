SELECT * EXCLUDE (kind, is_first) FROM mention_rows WHERE kind = 'context_domains'
