SELECT kind, id, count(*) AS observations, arg_min(score, place) AS first_score, arg_max(score, place) AS last_score,
       max(score) AS peak_score, first(fetched_at ORDER BY score DESC, place) AS peak_at, max(fall) AS max_drawdown,
       (last_score - first_score) * 3.6e9
           / nullif(greatest(epoch_us(arg_max(fetched_at, place)) - epoch_us(arg_min(fetched_at, place)), 0), 0)
           AS votes_per_hour
FROM (
    SELECT *, max(score) OVER (PARTITION BY kind, id ORDER BY place) - score AS fall
    FROM observations
    WHERE score IS NOT NULL
)
GROUP BY kind, id
HAVING count(*) >= 2
