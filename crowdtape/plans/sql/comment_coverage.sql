WITH shown AS (SELECT DISTINCT post_id, id FROM raw_comments WHERE kind = 'comment'),
hidden AS (SELECT post_id, id FROM raw_comments WHERE kind = 'more' EXCEPT SELECT * FROM shown),
threads AS (
    SELECT post_id,
           (SELECT arg_max(num_comments, place) FROM observations WHERE kind = 'post' AND id = t.post_id) AS reported,
           (SELECT count(*) FROM shown WHERE shown.post_id = t.post_id) AS landed,
           (SELECT count(*) FROM hidden WHERE hidden.post_id = t.post_id) AS still_hidden
    FROM (SELECT id AS post_id FROM raw_posts UNION SELECT post_id FROM raw_comments) t
)
SELECT *, if(reported IS NULL, NULL, greatest(reported - landed, 0)) AS missing FROM threads
