SELECT kind, id, ticker,
       coalesce(min(batch_id) FILTER (fetch_date < DATE '2024-02-16'), min(batch_id)) AS first_batch_id
FROM (SELECT *, unnest(tickers) AS ticker FROM observations)
GROUP BY kind, id, ticker
