SELECT batch_id, seq, id, lag(score) OVER (PARTITION BY id ORDER BY place) AS previous_score, score, tickers
FROM observations
WHERE kind = 'post' AND score IS NOT NULL
QUALIFY score - previous_score >= 50 AND len(tickers) > 0
