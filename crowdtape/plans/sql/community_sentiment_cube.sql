SELECT ['community_kind', 'community', 'kind', 'ticker'][grouping(community, kind) + 1] AS level,
       ticker, community, kind,
       sum(s * weight) / nullif(sum(weight), 0) AS sentiment, count(*) AS count, sum(weight)::BIGINT AS weight_sum
FROM (
    SELECT m.*, p.container AS community
    FROM scored m LEFT JOIN (SELECT * FROM items WHERE kind = 'post') p ON p.id = if(m.kind = 'post', m.id, m.container)
)
GROUP BY ticker, CUBE (community, kind)
