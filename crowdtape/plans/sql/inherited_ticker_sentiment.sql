WITH RECURSIVE silent AS (
    SELECT * FROM reply_links SEMI JOIN (SELECT id FROM items WHERE kind = 'comment' AND len(tickers) = 0) USING (id)
),
heirs AS (
    SELECT kind, id, ticker, false AS inherited FROM mentions
    UNION ALL
    SELECT 'comment', silent.id, ticker, true FROM heirs JOIN silent ON parent_kind = kind AND parent = heirs.id
)
SELECT ticker, date, sum(s * weight) / nullif(sum(weight), 0) AS sentiment, count(*) AS count,
       sum(weight)::BIGINT AS weight_sum
FROM heirs JOIN items USING (kind, id) JOIN sentiments USING (kind, id)
WHERE inherited
GROUP BY ticker, date
