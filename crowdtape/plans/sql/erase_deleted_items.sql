SELECT ticker, date, sum(s * weight) FILTER (stays) / nullif(sum(weight) FILTER (stays), 0) AS sentiment,
       count(*) FILTER (stays) AS count, (sum(weight) FILTER (stays))::BIGINT AS weight_sum,
       count(*) FILTER (NOT stays) AS erased
FROM scored
JOIN (
    SELECT kind, id, arg_max(last_text IS DISTINCT FROM '[deleted]', (batch_id, seq)) AS stays
    FROM (
        SELECT 'post' AS kind, id, batch_id, seq, selftext AS last_text FROM post_rows
        UNION ALL
        SELECT 'comment', id, batch_id, seq, body FROM comment_rows
    )
    GROUP BY kind, id
) USING (kind, id)
GROUP BY ticker, date
HAVING bool_or(stays)
