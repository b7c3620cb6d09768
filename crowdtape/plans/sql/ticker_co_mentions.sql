WITH counted AS (SELECT kind, id, ticker, count(*) OVER (PARTITION BY ticker) AS items FROM mentions)
SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS together, a.items AS items_a, b.items AS items_b,
       together * (SELECT count(DISTINCT (kind, id)) FROM counted) / (a.items * b.items) AS lift,
       together / (a.items + b.items - together) AS jaccard
FROM counted a JOIN counted b USING (kind, id)
WHERE a.ticker < b.ticker
GROUP BY a.ticker, b.ticker, a.items, b.items
HAVING together >= 2
