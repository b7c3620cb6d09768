SELECT ticker, to_timestamp(floor(created_utc / 3600) * 3600) AS hour_start, count(DISTINCT id) AS comments,
       count(DISTINCT author) AS authors
FROM (SELECT *, unnest(tickers) AS ticker FROM observations WHERE kind = 'comment')
GROUP BY ticker, hour_start
