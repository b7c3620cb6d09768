SELECT id, container AS post_id, username, text AS body, created_at, score
FROM items
WHERE kind = 'comment'
