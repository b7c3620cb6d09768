WITH gaps AS (
    SELECT *, created_utc - lag(created_utc) OVER (PARTITION BY ticker ORDER BY created_utc) AS gap
    FROM (SELECT DISTINCT unnest(tickers) AS ticker, id, created_utc FROM observations WHERE kind = 'comment')
)
SELECT ticker, to_timestamp(min(created_utc)) AS started_at, to_timestamp(max(created_utc)) AS ended_at,
       count(*) AS mentions
FROM (SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY ticker ORDER BY created_utc) AS burst FROM gaps)
GROUP BY ticker, burst
