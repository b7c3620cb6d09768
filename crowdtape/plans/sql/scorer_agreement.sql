SELECT kind,
       CASE WHEN lex_compound >= 0.05 THEN 'positive' WHEN lex_compound <= -0.05 THEN 'negative' ELSE 'neutral' END
           AS lex_label,
       model_label, count(*) AS items, count(*) / sum(count(*)) OVER (PARTITION BY kind) AS share,
       avg(abs(model_signed - lex_compound)) AS mean_gap, avg(model_conf) AS mean_conf
FROM scores
WHERE model_label IS NOT NULL AND model_signed IS NOT NULL
GROUP BY kind, lex_label, model_label
