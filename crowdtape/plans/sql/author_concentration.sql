WITH voices AS (
    SELECT ticker, date, author, sum(weight) AS held, sum(s * weight) AS pull,
           held / sum(held) OVER (PARTITION BY ticker, date) AS share,
           row_number() OVER (PARTITION BY ticker, date ORDER BY held DESC, author) AS rank
    FROM scored
    WHERE weight > 0 AND author IS NOT NULL
    GROUP BY ticker, date, author
)
SELECT ticker, date, count(*) AS authors, arg_min(author, rank) AS top_author, max(share) AS top_share,
       sum(share * share) AS concentration,
       sum(pull) FILTER (rank > 1) / sum(held) FILTER (rank > 1) AS sentiment_without_top
FROM voices
GROUP BY ticker, date
