WITH words AS (
    SELECT (kind, id) AS item, ltrim(spelling, '$') AS word, starts_with(spelling, '$') AS tagged
    FROM (SELECT kind, id, unnest(regexp_extract_all(text, '\$?[\p{L}\p{N}_]+')) AS spelling FROM items)
),
counts AS (
    SELECT word, count(DISTINCT item) AS items, count(DISTINCT item) FILTER (tagged) AS tagged FROM words GROUP BY word
)
SELECT t.word AS ticker, t.items, t.tagged AS cashtag_items, coalesce(l.items, 0) AS lower_items
FROM counts t LEFT JOIN counts l ON l.word = lower(t.word)
WHERE regexp_full_match(t.word, '[A-Z]{1,5}') AND t.items >= 10 AND t.tagged * 50 < t.items
  AND t.word NOT IN (SELECT ticker FROM stop_list)
