SELECT ticker AS symbol, row_number() OVER (ORDER BY ticker) AS position FROM whitelist
