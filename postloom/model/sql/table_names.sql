-- The ten published tables.
SELECT unnest(['authors', 'conversations', 'annotations', 'links', 'conversation_references',
               'context_annotations', 'context_domains', 'context_entities',
               'conversation_hashtags', 'hashtags']) AS table_name
