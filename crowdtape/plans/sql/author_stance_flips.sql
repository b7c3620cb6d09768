SELECT kind, id, ticker, author, created_at, s, lag(s) OVER opinions AS previous_s,
       lag(created_at) OVER opinions AS previous_at
FROM scored
WHERE s <> 0 AND author IS NOT NULL
WINDOW opinions AS (PARTITION BY author, ticker ORDER BY created_at, kind, id)
QUALIFY sign(s) <> sign(previous_s)
