SELECT id, first(community ORDER BY place) AS community, arg_min(coalesce(title, ''), place) AS title,
       arg_min(coalesce(selftext, ''), place) AS selftext, arg_min(created_at, place) AS created_at,
       arg_max(coalesce(score, 0), place) AS score, arg_max(coalesce(num_comments, 0), place) AS num_comments,
       CASE WHEN min(place[1]) = 2 THEN 'inserted' WHEN max(place[1]) = 1 THEN 'untouched' ELSE 'updated' END AS action
FROM (
    SELECT id, [1, batch_id, seq] AS place, listing AS community, title, selftext,
           to_timestamp(created_utc) AS created_at, score, num_comments
    FROM post_rows
    UNION ALL
    SELECT id, [2, line_id], community, title, selftext, created_at, score, num_comments FROM archived_posts
)
GROUP BY id
