SELECT split_part(scope, ' ', 2)::INT AS horizon_days, * EXCLUDE (scope)
FROM scoped_daily
WHERE starts_with(scope, 'within ')
