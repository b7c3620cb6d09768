WITH uses AS (
    SELECT DISTINCT id, first_tickers, lower(unnest(regexp_extract_all(text, '[A-Za-z]+'))) AS word
    FROM items
    WHERE kind = 'comment'
),
impacts AS (
    SELECT ticker, if(valence > 0, 'positive', 'negative') AS side, word, count(*) AS comments,
           comments * valence AS impact
    FROM (SELECT word, unnest(first_tickers) AS ticker FROM uses) JOIN lexicon_words ON token = word AND kind = 'word'
    GROUP BY ticker, word, valence
)
SELECT ticker, side,
       (row_number() OVER (PARTITION BY ticker, side ORDER BY round(abs(impact), 6) DESC, word))::INT AS rank,
       word, comments, impact
FROM impacts
QUALIFY rank <= 5
