SELECT ticker, container AS listing, count(*) AS posts, first(id ORDER BY created_at, id) AS first_post_id,
       min(created_at) AS first_at, (row_number() OVER arrival)::INT AS position,
       (epoch_us(first_at) - epoch_us(min(first_at) OVER arrival)) / 1e6 AS lag_seconds
FROM (SELECT *, unnest(first_tickers) AS ticker FROM items WHERE kind = 'post')
GROUP BY ticker, container
WINDOW arrival AS (PARTITION BY ticker ORDER BY min(created_at), container)
