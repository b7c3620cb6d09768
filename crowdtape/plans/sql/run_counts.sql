WITH runs AS (
    SELECT kind, id, batch_id, count(*) AS landed, arg_max(coalesce(score, 0), seq) AS votes,
           lag(votes) OVER (PARTITION BY kind, id ORDER BY batch_id) AS earlier
    FROM (
        SELECT 'post' AS kind, id, batch_id, seq, score FROM raw_posts
        UNION ALL
        SELECT kind, id, batch_id, seq, score FROM raw_comments WHERE kind = 'comment' AND created_utc IS NOT NULL
    )
    GROUP BY kind, id, batch_id
)
SELECT batch_id, kind, sum(landed)::BIGINT AS landed_rows, count(*) AS items, count(*) - count(earlier) AS inserted,
       count(earlier) AS seen_again, count(*) FILTER (votes <> earlier) AS votes_changed,
       coalesce(sum(votes - earlier), 0)::BIGINT AS vote_delta
FROM runs
GROUP BY batch_id, kind
