SELECT ticker, min(date) AS start_date, max(date) AS end_date, direction, count(*)::INT AS days,
       sum(count)::BIGINT AS mentions
FROM (
    SELECT *, if(sentiment > 0, 'bullish', 'bearish') AS direction,
           date - (row_number() OVER (PARTITION BY ticker, direction ORDER BY date))::INT AS streak
    FROM daily
    WHERE abs(sentiment) > 1e-9
)
GROUP BY ticker, direction, streak
HAVING count(*) >= 2
