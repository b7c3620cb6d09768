WITH counts AS (SELECT ticker, date, count(*) AS mentions FROM mentions GROUP BY ticker, date)
SELECT t.ticker, t.date, t.mentions, avg(coalesce(b.mentions, 0)) AS baseline,
       stddev_pop(coalesce(b.mentions, 0)) AS deviation, (t.mentions - baseline) / nullif(deviation, 0) AS z
FROM (SELECT *, date - unnest(range(1, 15))::INT AS earlier FROM counts) t
LEFT JOIN counts b ON b.ticker = t.ticker AND b.date = t.earlier
WHERE t.mentions >= 5 AND t.date - 14 >= (SELECT min(date) FROM items)
GROUP BY t.ticker, t.date, t.mentions
HAVING t.mentions - baseline - 3 * deviation > 1e-9
