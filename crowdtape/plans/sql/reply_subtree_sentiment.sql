WITH RECURSIVE links AS (SELECT id, parent FROM reply_links WHERE parent_kind = 'comment'),
paths AS (
    SELECT kind, id, []::VARCHAR[] AS ancestors FROM items ANTI JOIN links USING (id) WHERE kind = 'comment'
    UNION ALL
    SELECT kind, links.id, [parent] || ancestors FROM paths JOIN links ON parent = paths.id
)
SELECT ancestor AS id, count(*) AS descendants, max(steps)::INT AS height,
       sum(if(s IS NULL, 0, weight))::BIGINT AS weight_sum, sum(s * weight) / nullif(weight_sum, 0) AS sentiment
FROM (SELECT kind, id, unnest(ancestors) AS ancestor, generate_subscripts(ancestors, 1) AS steps FROM paths)
JOIN items USING (kind, id)
LEFT JOIN sentiments USING (kind, id)
GROUP BY ancestor
