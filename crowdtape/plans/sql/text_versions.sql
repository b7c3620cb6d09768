WITH edits AS (
    SELECT *, text IS DISTINCT FROM lag(text) OVER (PARTITION BY kind, id ORDER BY place) AS edited FROM observations
),
versions AS (
    SELECT kind, id, version, text, tickers, arg_min(fetched_at, place) AS valid_from, count(*) AS observations,
           lead(valid_from) OVER item AS valid_to, lag(tickers, 1, []) OVER item AS earlier
    FROM (SELECT *, (sum(edited::INT) OVER (PARTITION BY kind, id ORDER BY place))::INT AS version FROM edits)
    GROUP BY kind, id, version, text, tickers
    WINDOW item AS (PARTITION BY kind, id ORDER BY version)
)
SELECT kind, id, version, text, valid_from, valid_to, observations,
       [ticker FOR ticker IN tickers IF NOT list_contains(earlier, ticker)] AS added,
       [ticker FOR ticker IN earlier IF NOT list_contains(tickers, ticker)] AS removed
FROM versions
