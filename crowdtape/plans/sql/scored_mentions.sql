SELECT kind, id, ticker, date, s, weight, if(model_signed IS NULL, 'lexicon', 'model') AS scorer
FROM scored JOIN scores USING (kind, id)
