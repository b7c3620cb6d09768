SELECT kind, date, count(*) AS items, count(*) - count(lex_compound) AS unscored,
       sum(if(lex_compound IS NULL, length(text), 0))::BIGINT AS unscored_chars, count(model_signed) AS classified,
       count(*) FILTER (date >= DATE '2024-02-16') AS due_for_rescore
FROM items LEFT JOIN scores USING (kind, id)
GROUP BY kind, date
