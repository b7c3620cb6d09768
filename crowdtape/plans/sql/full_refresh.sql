SELECT ticker, date, sum(s * weight) / nullif(sum(weight), 0) AS sentiment, count(*) AS count,
       sum(weight)::BIGINT AS weight_sum
FROM (
    SELECT unnest(tickers) AS ticker, date, weight, lex_compound AS s
    FROM scoped_items JOIN lexicon_results USING (text)
    WHERE scope = 'kept'
)
GROUP BY ticker, date
