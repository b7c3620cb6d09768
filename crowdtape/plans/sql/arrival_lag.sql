SELECT *, sum(items) OVER by_then / sum(items) OVER whole AS item_share_by_then,
       sum(weight_sum) OVER by_then / nullif(sum(weight_sum) OVER whole, 0) AS weight_share_by_then
FROM (
    SELECT kind, (fetch_date - date)::INT AS days_late, count(*) AS items, sum(weight)::BIGINT AS weight_sum
    FROM items
    GROUP BY kind, days_late
)
WINDOW whole AS (PARTITION BY kind), by_then AS (PARTITION BY kind ORDER BY days_late)
