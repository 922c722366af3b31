-- Every mention of a domain or entity in the post lines, and whether it is the first of its id.
SELECT kind, seq, pos, conversation_id, (subject ->> 'id')::BIGINT AS id,
       left(subject ->> 'name', 255) AS name, subject ->> 'description' AS description,
       row_number() OVER (PARTITION BY kind, id ORDER BY seq, pos) = 1 AS is_first
FROM (SELECT seq, pos, conversation_id, unnest(['context_domains', 'context_entities']) AS kind,
             unnest([item -> 'domain', item -> 'entity']) AS subject
      FROM child_rows WHERE table_name = 'context_annotations')
