SELECT date_trunc('week', date)::DATE AS week_start, ticker, count(*) AS mentions,
       (sum(count(*)) OVER (PARTITION BY week_start))::BIGINT AS week_mentions
FROM mentions
GROUP BY week_start, ticker
QUALIFY 100 * count(*) >= week_mentions
