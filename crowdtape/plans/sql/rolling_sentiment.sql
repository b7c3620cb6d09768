WITH calendar AS (
    SELECT ticker, min(date) + unnest(range(max(date) - min(date) + 1))::INT AS date FROM daily GROUP BY ticker
)
SELECT c.ticker, c.date, coalesce(d.count, 0) AS count, coalesce(sum(d.count) OVER week, 0)::BIGINT AS count_7d,
       sum(d.sentiment * d.weight_sum) OVER week / nullif(sum(d.weight_sum) OVER week, 0) AS sentiment_7d,
       k.sentiment AS last_sentiment, (c.date - k.date)::INT AS stale_days
FROM calendar c
LEFT JOIN daily d ON d.ticker = c.ticker AND d.date = c.date
ASOF LEFT JOIN (SELECT * FROM daily WHERE weight_sum > 0) k ON k.ticker = c.ticker AND k.date <= c.date
WINDOW week AS (PARTITION BY c.ticker ORDER BY c.date ROWS 6 PRECEDING)
