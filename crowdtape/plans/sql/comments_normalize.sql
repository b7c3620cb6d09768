SELECT batch_id, seq, id, container AS post_id, username, text AS body, coalesce(score, 0) AS score, created_at
FROM observations
WHERE kind = 'comment'
