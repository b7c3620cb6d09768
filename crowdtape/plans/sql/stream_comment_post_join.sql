SELECT c.batch_id, c.seq AS comment_seq, p.seq AS post_seq, c.id AS comment_id, post_id, listing,
       coalesce(p.score, 0) AS post_score, c.created_utc - p.created_utc AS reply_seconds
FROM comment_rows c JOIN post_rows p ON p.batch_id = c.batch_id AND p.id = post_id
