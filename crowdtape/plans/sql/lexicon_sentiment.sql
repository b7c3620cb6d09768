SELECT batch_id, seq, lex_pos, lex_neg, lex_neu, lex_compound
FROM (SELECT DISTINCT batch_id, seq, coalesce(body, '') AS text FROM raw_comments)
JOIN lexicon_results USING (text)
