SELECT ticker, date, sum(s * weight) / nullif(sum(weight), 0) AS sentiment, count(*) AS count,
       sum(weight)::BIGINT AS weight_sum
FROM (
    SELECT ticker, date, weight, coalesce(s, lex_compound) AS s
    FROM mentions JOIN lexicon_results USING (text) LEFT JOIN sentiments USING (kind, id)
)
GROUP BY ticker, date
