WITH series AS (SELECT * FROM daily WHERE weight_sum > 0 QUALIFY count(*) OVER (PARTITION BY ticker) >= 10),
pairs AS (
    SELECT a.ticker, b.ticker AS peer, count(*) AS days, corr(a.sentiment, b.sentiment) AS correlation
    FROM series a JOIN series b USING (date)
    WHERE a.ticker <> b.ticker
    GROUP BY a.ticker, b.ticker
    HAVING days >= 10 AND least(max(a.sentiment) - min(a.sentiment), max(b.sentiment) - min(b.sentiment)) >= 1e-9
)
SELECT ticker, (row_number() OVER (PARTITION BY ticker ORDER BY round(correlation, 9) DESC, peer))::INT AS rank, peer,
       days, correlation
FROM pairs
QUALIFY rank <= 5
