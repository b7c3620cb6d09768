SELECT *
FROM (
    SELECT * EXCLUDE (scope), 1 AS run FROM scoped_daily WHERE scope = 'early'
    UNION ALL
    SELECT *, 2 FROM daily ANTI JOIN stop_list USING (ticker)
)
QUALIFY run = max(run) OVER (PARTITION BY ticker, date)
