WITH periods AS (
    SELECT grain, ticker, date_trunc(grain, date)::DATE AS period_start,
           sum(s * weight) / nullif(sum(weight), 0) AS sentiment, count(*) AS count, sum(weight)::BIGINT AS weight_sum
    FROM (SELECT *, unnest(['week', 'month']) AS grain FROM scored)
    GROUP BY grain, ticker, period_start
)
SELECT p.*, p.count / sum(p.count) OVER (PARTITION BY p.grain, p.period_start) AS share,
       p.sentiment - b.sentiment AS change
FROM periods p
LEFT JOIN periods b
    ON b.grain = p.grain AND b.ticker = p.ticker AND b.period_start = date_trunc(p.grain, p.period_start - 1)::DATE
