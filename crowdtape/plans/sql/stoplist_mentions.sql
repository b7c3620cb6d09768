SELECT kind, id, coalesce(list(ticker ORDER BY ticker) FILTER (NOT stopped), []) AS kept,
       coalesce(list(ticker ORDER BY ticker) FILTER (stopped), []) AS dropped
FROM (SELECT *, ticker IN (SELECT ticker FROM stop_list) AS stopped FROM mentions)
GROUP BY kind, id
