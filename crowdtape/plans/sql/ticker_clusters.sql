WITH RECURSIVE counted AS (
    SELECT kind, id, ticker, count(*) OVER (PARTITION BY ticker) AS items
    FROM mentions ANTI JOIN stop_list USING (ticker)
),
links AS (
    SELECT a.ticker, b.ticker AS other
    FROM counted a JOIN counted b USING (kind, id)
    GROUP BY a.ticker, b.ticker, a.items, b.items
    HAVING count(*) >= 2 AND 20 * count(*) >= a.items + b.items - count(*)
),
reached AS (
    SELECT ticker, ticker AS origin FROM counted
    UNION
    SELECT other, origin FROM reached JOIN links USING (ticker) WHERE origin < other
)
SELECT ticker, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached
GROUP BY ticker
