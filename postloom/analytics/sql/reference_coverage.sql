SELECT claim.id AS conversation_id, claim.type, reported,
       count(DISTINCT edge.conversation_id) AS found, reported - found AS missing
FROM (SELECT id, unnest(['retweeted', 'replied_to', 'quoted']) AS type,
             unnest([retweet_count, reply_count, quote_count]) AS reported
      FROM posts) claim
LEFT JOIN staged_conversation_references edge
  ON parent_id = claim.id AND edge.type = claim.type AND edge.conversation_id <> claim.id
GROUP BY claim.id, claim.type, reported HAVING reported > 0 OR found > 0
