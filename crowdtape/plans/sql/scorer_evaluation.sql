WITH labelled AS (
    SELECT label AS truth, model_label,
           CASE WHEN lex_compound >= 0.05 THEN 'positive' WHEN lex_compound <= -0.05 THEN 'negative' ELSE 'neutral' END
               AS lex_label
    FROM comment_scores JOIN comment_labels USING (comment_id)
),
guesses AS (
    SELECT truth, unnest(['lexicon', 'model', 'combined']) AS scorer,
           unnest([lex_label, model_label, coalesce(model_label, lex_label)]) AS guess
    FROM labelled
)
SELECT scorer, label, count(guess) FILTER (truth = label) AS actual, count(*) FILTER (guess = label) AS predicted,
       count(*) FILTER (truth = label AND guess = label) AS correct, correct / nullif(predicted, 0) AS precision,
       correct / nullif(actual, 0) AS recall, 2 * correct / nullif(actual + predicted, 0) AS f1
FROM (
    SELECT scorer, unnest(['positive', 'neutral', 'negative']) AS label
    FROM unnest(['lexicon', 'model', 'combined']) AS scorers(scorer)
)
LEFT JOIN guesses USING (scorer)
GROUP BY scorer, label
