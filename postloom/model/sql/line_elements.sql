-- Every element of the five arrays of a post, with its place from 1.
SELECT seq, owner, generate_subscripts(items, 1)::INTEGER AS pos, unnest(items) AS item
FROM (
    SELECT seq,
           unnest(['context', 'hashtag', 'annotation', 'url', 'reference']) AS owner,
           unnest([json_extract(doc, '$.context_annotations[*]'),
                   json_extract(doc, '$.entities.hashtags[*]'),
                   json_extract(doc, '$.entities.annotations[*]'),
                   json_extract(doc, '$.entities.urls[*]'),
                   json_extract(doc, '$.referenced_tweets[*]')]) AS items
    FROM line_documents
    WHERE input_name = 'conversation_lines'
)
