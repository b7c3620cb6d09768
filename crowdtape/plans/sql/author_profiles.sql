WITH interests AS (
    SELECT username, count(*) AS tickers, first(ticker ORDER BY items DESC, ticker) AS top_ticker
    FROM (SELECT username, ticker, count(*) AS items FROM mentions GROUP BY username, ticker)
    GROUP BY username
)
SELECT username, count(*) FILTER (kind = 'post') AS posts, count(*) FILTER (kind = 'comment') AS comments,
       count(DISTINCT date) AS active_days, sum(score)::BIGINT AS votes, avg(s) AS mean_sentiment,
       coalesce(max(interests.tickers), 0) AS tickers, max(top_ticker) AS top_ticker
FROM items LEFT JOIN sentiments USING (kind, id) LEFT JOIN interests USING (username)
GROUP BY username
