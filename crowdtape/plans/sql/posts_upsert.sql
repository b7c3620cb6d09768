SELECT i.id, listing, username, coalesce(title, '') AS title, coalesce(selftext, '') AS selftext,
       coalesce(url, '') AS url, coalesce(permalink, '') AS permalink, created_at, i.score,
       (SELECT arg_max(num_comments, place) FROM observations o WHERE o.kind = 'post' AND o.id = i.id) AS num_comments
FROM items i JOIN post_rows USING (batch_id, seq)
WHERE kind = 'post'
