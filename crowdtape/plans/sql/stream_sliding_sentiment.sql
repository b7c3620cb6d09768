SELECT ticker, window_start, sum(s * weight) / nullif(sum(weight), 0) AS sentiment, count(*) AS count,
       sum(weight)::BIGINT AS weight_sum
FROM (
    SELECT *, to_timestamp((floor(created_utc / 21600) - unnest(range(4))) * 21600) AS window_start
    FROM scored
    WHERE kind = 'comment'
)
GROUP BY ticker, window_start
