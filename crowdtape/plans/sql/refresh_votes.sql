SELECT ticker, e.date, sum(s * i.weight) / nullif(sum(i.weight), 0) AS sentiment, count(*) AS count,
       sum(i.weight)::BIGINT AS weight_sum, sum(e.weight)::BIGINT AS old_weight_sum,
       count(*) FILTER (i.weight <> e.weight) AS reweighted
FROM (SELECT *, unnest(tickers) AS ticker FROM scoped_items WHERE scope = 'early') e
JOIN items i USING (kind, id)
JOIN sentiments USING (kind, id)
GROUP BY ticker, e.date
