SELECT ticker, date,
       (row_number() OVER (PARTITION BY ticker, date ORDER BY round(abs(s * weight), 6) DESC, kind, id))::INT AS rank,
       kind, id, weight, s * weight / weight_sum AS contribution
FROM scored JOIN daily USING (ticker, date)
WHERE s * weight <> 0
QUALIFY rank <= 3
