WITH RECURSIVE links AS (SELECT id, parent FROM reply_links WHERE parent_kind = 'comment'),
rooted AS (
    SELECT id, id AS root_id, 1 AS depth, starts_with(parent_id, 't3_') AS complete
    FROM items ANTI JOIN links USING (id)
    WHERE kind = 'comment'
    UNION ALL
    SELECT links.id, root_id, depth + 1, complete FROM rooted JOIN links ON parent = rooted.id
)
SELECT id, parent AS parent_comment_id, root_id, depth, coalesce(complete, false) AS complete
FROM items LEFT JOIN links USING (id) LEFT JOIN rooted USING (id)
WHERE kind = 'comment'
