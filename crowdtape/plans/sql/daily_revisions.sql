SELECT ticker, date, o.sentiment AS old_sentiment, n.sentiment AS new_sentiment, o.count AS old_count,
       n.count AS new_count, o.weight_sum AS old_weight_sum, n.weight_sum AS new_weight_sum
FROM (SELECT * FROM scoped_daily WHERE scope = 'early') o FULL JOIN daily n USING (ticker, date)
WHERE date < DATE '2024-02-16'
  AND (o.count IS DISTINCT FROM n.count OR o.weight_sum <> n.weight_sum OR abs(o.sentiment - n.sentiment) > 1e-9)
