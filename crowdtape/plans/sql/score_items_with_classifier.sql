SELECT kind, id, lex_pos, lex_neg, lex_neu, lex_compound, model_label, model_conf, model_signed, scored_at
FROM (SELECT * FROM fresh_scores ANTI JOIN scores USING (kind, id))
JOIN items USING (kind, id)
JOIN classifier_results USING (text)
