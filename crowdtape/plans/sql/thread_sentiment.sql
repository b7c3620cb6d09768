WITH rated AS (SELECT * FROM items LEFT JOIN sentiments USING (kind, id))
SELECT p.id AS post_id, p.s AS post_sentiment, count(c.id) AS comments, count(DISTINCT c.author) AS commenters,
       sum(c.s * c.weight) / nullif(sum(c.weight) FILTER (c.s IS NOT NULL), 0) AS thread_sentiment,
       count(*) FILTER (sign(c.s) * sign(p.s) < 0) AS opposing
FROM rated p LEFT JOIN rated c ON c.kind = 'comment' AND c.container = p.id
WHERE p.kind = 'post'
GROUP BY p.id, p.s
