WITH landed AS (SELECT DISTINCT * FROM raw_comments),
examined AS (SELECT * FROM landed WHERE kind = 'comment')
SELECT 'raw_posts' AS table_name, 'repeated_row' AS rule, count(*) AS checked_rows,
       count(*) - count(DISTINCT (batch_id, seq)) AS bad_rows
FROM raw_posts
UNION ALL
SELECT 'raw_comments', 'repeated_row', count(*), count(*) - count(DISTINCT (batch_id, seq)) FROM raw_comments
UNION ALL
SELECT 'raw_comments', 'placeholder', count(*), count(*) FILTER (kind <> 'comment') FROM landed
UNION ALL
SELECT 'raw_posts', unnest(['missing_author', 'missing_score', 'missing_text']), count(*),
       unnest([count(*) FILTER (coalesce(author, '') = ''), count(*) FILTER (score IS NULL),
               count(*) FILTER (concat(title, selftext) = '')])
FROM post_rows
UNION ALL
SELECT 'raw_comments',
       unnest(['missing_author', 'missing_score', 'missing_text', 'missing_time', 'unknown_post', 'unknown_parent']),
       count(*),
       unnest([count(*) FILTER (coalesce(author, '') = ''), count(*) FILTER (score IS NULL),
               count(*) FILTER (coalesce(body, '') = ''), count(*) FILTER (created_utc IS NULL),
               count(*) FILTER (post_id NOT IN (SELECT id FROM raw_posts)),
               count(*) FILTER (starts_with(parent_id, 't1_') AND parent_id[4:] NOT IN (SELECT id FROM examined))])
FROM examined
