WITH RECURSIVE nodes AS (
    SELECT batch_id, post_id, 't3_' || post_id AS parent_id, 1 AS depth,
           unnest(json_extract(if(json_valid(replies), replies, '[]'), '$[*]')) AS node
    FROM (SELECT DISTINCT * FROM raw_threads WHERE post_id IN (SELECT id FROM raw_posts))
    UNION ALL
    SELECT batch_id, post_id, 't1_' || (node ->> 'id'), depth + 1, unnest(json_extract(node, '$.replies[*]'))
    FROM nodes
    WHERE (node ->> 'kind') = 'comment'
)
SELECT batch_id, post_id, node ->> 'id' AS id, parent_id, depth, node ->> 'author' AS author, node ->> 'body' AS body,
       (node ->> 'score')::BIGINT AS score, to_timestamp((node ->> 'created_utc')::DOUBLE) AS created_at
FROM nodes
WHERE (node ->> 'kind') = 'comment'
