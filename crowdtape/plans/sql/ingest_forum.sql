SELECT kind, id, container, username, text, created_at, score, num_comments, tickers
FROM scoped_items
WHERE scope = 'kept'
