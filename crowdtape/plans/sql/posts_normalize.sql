SELECT batch_id, seq, o.id, username, coalesce(title, '') AS title, coalesce(selftext, '') AS selftext,
       coalesce(url, '') AS url, coalesce(permalink, '') AS permalink, coalesce(o.score, 0) AS score, o.num_comments,
       created_at
FROM observations o JOIN post_rows USING (batch_id, seq)
WHERE kind = 'post'
