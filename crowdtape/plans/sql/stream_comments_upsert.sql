SELECT id, container AS post_id, username, text AS body, created_at, score,
       (SELECT max(batch_id) FROM comment_rows WHERE comment_rows.id = items.id) AS last_batch_id
FROM items
WHERE kind = 'comment'
