WITH ranked AS (
    SELECT date, (row_number() OVER (PARTITION BY date ORDER BY count(*) DESC, sum(weight) DESC, ticker))::INT AS rank,
           ticker, count(*) AS mentions, sum(weight)::BIGINT AS weight_sum
    FROM mentions ANTI JOIN stop_list USING (ticker)
    GROUP BY date, ticker
)
SELECT t.*, y.rank AS previous_rank
FROM ranked t LEFT JOIN ranked y ON y.ticker = t.ticker AND y.date = t.date - 1
WHERE t.rank <= 10
