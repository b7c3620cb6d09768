SELECT ticker, date, count(*) FILTER (s > 0) AS bullish, count(*) FILTER (s < 0) AS bearish,
       count(*) FILTER (s = 0) AS neutral, min(s) FILTER (4 * held >= total) AS q1,
       min(s) FILTER (2 * held >= total) AS median, min(s) FILTER (4 * held >= 3 * total) AS q3
FROM (
    SELECT *, sum(weight) OVER (PARTITION BY ticker, date ORDER BY s) AS held,
           nullif(sum(weight) OVER (PARTITION BY ticker, date), 0) AS total
    FROM scored
)
GROUP BY ticker, date
