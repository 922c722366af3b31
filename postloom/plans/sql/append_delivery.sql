WITH old_children (table_name, id, parent_id, tag) AS (
    SELECT 'annotations', id, NULL::BIGINT, NULL::VARCHAR FROM staged_annotations
    UNION ALL SELECT 'links', id, NULL, NULL FROM staged_links
    UNION ALL SELECT 'conversation_references', id, parent_id, NULL
              FROM staged_conversation_references
    UNION ALL SELECT 'context_annotations', id, NULL, NULL FROM staged_context_annotations
    UNION ALL SELECT 'conversation_hashtags', id, NULL, tag FROM staged_conversation_hashtags
), children AS (
    SELECT *, true AS is_old FROM old_children
    UNION ALL
    SELECT table_name, id + coalesce(last_id, 0),
           if(table_name = 'conversation_references', item ->> 'id', NULL)::BIGINT,
           item ->> 'tag', false
    FROM child_rows
    LEFT JOIN (SELECT table_name, max(id) AS last_id FROM old_children GROUP BY ALL)
        USING (table_name)
), all_posts AS (
    SELECT id, author_id, true AS is_old FROM posts
    UNION ALL SELECT id, author_id, false FROM first_post_rows ANTI JOIN posts USING (id)
), offered (table_name, id, is_old) AS (
    SELECT table_name, id, is_old FROM children
    WHERE parent_id IS NULL OR parent_id IN (SELECT id FROM all_posts)
    UNION ALL SELECT 'hashtags', id, is_old FROM children WHERE table_name = 'conversation_hashtags'
              QUALIFY tag IS NULL OR id = min(id) OVER (PARTITION BY tag)
    UNION ALL SELECT 'conversations', id, is_old FROM all_posts
    UNION ALL SELECT 'authors', id, true FROM staged_authors
    UNION ALL SELECT 'authors', id, false FROM author_rows
    UNION ALL SELECT 'authors', author_id, false FROM all_posts
    UNION ALL SELECT 'context_domains', id, true FROM staged_context_domains
    UNION ALL SELECT 'context_entities', id, true FROM staged_context_entities
    UNION ALL SELECT kind, id, false FROM mention_rows
)
SELECT table_name, count(*) FILTER (is_old) AS old_rows, count(*) FILTER (NOT is_old) AS new_rows,
       max(id) AS max_id
FROM table_names
LEFT JOIN (SELECT table_name, id, bool_or(is_old) AS is_old FROM offered GROUP BY ALL)
    USING (table_name)
GROUP BY table_name
