-- Definitions that all statements in this folder share.
WITH post_rows AS (SELECT DISTINCT * FROM raw_posts),
comment_rows AS (SELECT DISTINCT * FROM raw_comments WHERE kind = 'comment' AND created_utc IS NOT NULL),
sightings AS (
    SELECT 'post' AS kind, id, batch_id, seq, listing AS container, NULL AS parent_id, nullif(author, '') AS author,
           coalesce(title, '') || ' ' || coalesce(selftext, '') AS text, score,
           coalesce(num_comments, 0) AS num_comments, created_utc, fetched_at
    FROM post_rows
    UNION ALL
    SELECT 'comment', id, batch_id, seq, post_id, parent_id, nullif(author, ''), coalesce(body, ''), score,
           NULL, created_utc, fetched_at
    FROM comment_rows
),
observations AS (
    SELECT *,
           {'batch_id': batch_id, 'seq': seq} AS place,
           'u_' || coalesce(author, 'deleted') AS username,
           to_timestamp(created_utc) AS created_at,
           DATE '1970-01-01' + floor(created_utc / 86400)::INT AS date,
           DATE '1970-01-01' + floor(epoch(fetched_at) / 86400)::INT AS fetch_date,
           greatest(coalesce(score, 0), 0) AS weight,
           list_sort(list_distinct(
               [word FOR word IN regexp_extract_all(text, '[\p{L}\p{N}_]+') IF regexp_full_match(word, '[A-Z]{1,5}')]
           )) AS tickers
    FROM sightings
),
-- The subsets of observations that different jobs work on, each under the name of its scope.
top_posts AS (
    SELECT batch_id, seq, listing, (row_number() OVER (PARTITION BY batch_id, listing ORDER BY seq))::INT AS position,
           id, score
    FROM post_rows
    QUALIFY position <= 200
),
kept_posts AS (SELECT * FROM top_posts WHERE listing IN ('stocks', 'wallstreetbets', 'investing')),
scoped_observations AS (
    SELECT 'early' AS scope, * FROM observations WHERE fetch_date < DATE '2024-02-16'
    UNION ALL
    SELECT 'kept', * FROM observations SEMI JOIN kept_posts USING (batch_id, seq) WHERE kind = 'post'
    UNION ALL
    SELECT 'kept', * FROM observations o SEMI JOIN kept_posts p ON p.batch_id = o.batch_id AND p.id = o.container
    WHERE kind = 'comment'
    UNION ALL
    SELECT 'within ' || unnest([days FOR days IN [0, 1, 7] IF fetch_date - date <= days]), * FROM observations
),
scoped_items AS (
    SELECT scope, kind, id, arg_min(container, place) AS container, arg_min(username, place) AS username,
           arg_min(text, place) AS text, arg_min(created_at, place) AS created_at, arg_min(date, place) AS date,
           arg_max(coalesce(score, 0), place) AS score, arg_max(num_comments, place) AS num_comments,
           arg_max(weight, place) AS weight, list_sort(list_distinct(flatten(list(tickers)))) AS tickers
    FROM scoped_observations
    GROUP BY scope, kind, id
),
items AS (
    SELECT f.* EXCLUDE (score, weight, tickers), f.tickers AS first_tickers, l.score, l.weight, l.tickers
    FROM (SELECT * FROM observations QUALIFY row_number() OVER (PARTITION BY kind, id ORDER BY place) = 1) f
    JOIN (
        SELECT kind, id, arg_max(coalesce(score, 0), place) AS score, arg_max(weight, place) AS weight,
               list_sort(list_distinct(flatten(list(tickers)))) AS tickers
        FROM observations
        GROUP BY kind, id
    ) l USING (kind, id)
),
mentions AS (SELECT *, unnest(tickers) AS ticker FROM items),
scores AS (
    SELECT 'post' AS kind, post_id AS id, * EXCLUDE (post_id) FROM post_scores
    UNION ALL
    SELECT 'comment', comment_id, * EXCLUDE (comment_id) FROM comment_scores
),
sentiments AS (SELECT kind, id, coalesce(model_signed, lex_compound) AS s FROM scores),
scored AS (SELECT * FROM mentions JOIN sentiments USING (kind, id)),
daily AS (
    SELECT ticker, date, sum(s * weight) / nullif(sum(weight), 0) AS sentiment, count(*) AS count,
           sum(weight)::BIGINT AS weight_sum
    FROM scored
    GROUP BY ticker, date
),
scoped_daily AS (
    SELECT scope, ticker, date, sum(s * weight) / nullif(sum(weight), 0) AS sentiment, count(*) AS count,
           sum(weight)::BIGINT AS weight_sum
    FROM (SELECT *, unnest(tickers) AS ticker FROM scoped_items) JOIN sentiments USING (kind, id)
    GROUP BY scope, ticker, date
),
reply_links AS (
    SELECT c.id, c.author, p.kind AS parent_kind, p.id AS parent, p.author AS parent_author
    FROM items c JOIN items p ON c.parent_id = if(p.kind = 'post', 't3_', 't1_') || p.id
),
-- Lexicon and classifier scores of every distinct text.
texts AS (SELECT text FROM sightings UNION SELECT coalesce(body, '') FROM raw_comments),
numbered_texts AS MATERIALIZED (SELECT row_number() OVER (ORDER BY text) AS text_no, text FROM texts),
lexicon_tokens AS (
    SELECT text_no, regexp_matches(text, '\p{Ll}') AS mixed_case, generate_subscripts(runs, 1) AS place,
           regexp_replace(unnest(runs), '^[[:punct:]]+|[[:punct:]]+$', '', 'g') AS written
    FROM (SELECT *, regexp_extract_all(text, '[^\p{Z}\t-\r\x{85}]{2,}') AS runs FROM numbered_texts)
),
token_valences AS (
    SELECT text_no,
           v0 + if(shouted, sign(v0) * 0.733, 0) AS v1,
           if(role_1 = 'negator', v1 * -0.74,
              v1 + sign(v1) * 0.293 * ((role_1 = 'booster')::INT - (role_1 = 'dampener')::INT)) AS v2,
           if(role_2 = 'negator', v2 * -0.74,
              v2 + sign(v2) * 0.293 * 0.95 * ((role_2 = 'booster')::INT - (role_2 = 'dampener')::INT)) AS v3,
           if(role_3 = 'negator', v3 * -0.74,
              v3 + sign(v3) * 0.293 * 0.9 * ((role_3 = 'booster')::INT - (role_3 = 'dampener')::INT)) AS v4,
           v4 * CASE WHEN place < but_place THEN 0.5 WHEN place > but_place THEN 1.5 ELSE 1 END AS v
    FROM (
        SELECT text_no, place, if(kind = 'word', valence, 0) AS v0,
               mixed_case AND written = upper(written) AND written <> lower(written) AS shouted,
               coalesce(lag(kind, 1) OVER reading, '') AS role_1,
               coalesce(lag(kind, 2) OVER reading, '') AS role_2,
               coalesce(lag(kind, 3) OVER reading, '') AS role_3,
               min(place) FILTER (lower(written) = 'but') OVER (PARTITION BY text_no) AS but_place
        FROM lexicon_tokens LEFT JOIN lexicon_words ON token = lower(written)
        WINDOW reading AS (PARTITION BY text_no ORDER BY place)
    )
),
text_valences AS (
    SELECT text,
           len(string_split(text, '?')) - 1 AS questions,
           0.292::DOUBLE * least(len(string_split(text, '!')) - 1, 4)
               + CASE WHEN questions > 3 THEN 0.96 WHEN questions > 1 THEN 0.18 * questions ELSE 0 END AS emphasis,
           if(abs(total) < 1e-9, 0, total + sign(total) * emphasis) AS x,
           ups + if(ups - downs >= 1e-9, emphasis, 0) AS positive,
           downs + if(downs - ups >= 1e-9, emphasis, 0) AS negative,
           zeros
    FROM numbered_texts
    LEFT JOIN (
        SELECT text_no, sum(v) AS total, sum(if(v >= 1e-9, v + 1, 0)) AS ups, sum(if(v <= -1e-9, 1 - v, 0)) AS downs,
               count(*) FILTER (abs(v) < 1e-9) AS zeros
        FROM token_valences
        GROUP BY text_no
    ) USING (text_no)
),
lexicon_results AS (
    SELECT text,
           coalesce(positive / (positive + negative + zeros), 0) AS lex_pos,
           coalesce(negative / (positive + negative + zeros), 0) AS lex_neg,
           coalesce(zeros / (positive + negative + zeros), 0) AS lex_neu,
           coalesce(x / sqrt(x * x + 15), 0) AS lex_compound
    FROM text_valences
),
label_totals AS (
    SELECT text_no, label, coalesce(sum(weight), 0) AS total, max(total) OVER (PARTITION BY text_no) AS best
    FROM (
        SELECT text_no, lower(written) AS token,
               unnest((SELECT list(DISTINCT label) FROM classifier_weights)) AS label
        FROM (
            SELECT text_no, unnest(['[bias]'] || regexp_extract_all(text, '[A-Za-z]+')[1:256]) AS written
            FROM numbered_texts
        )
    )
    LEFT JOIN classifier_weights USING (token, label)
    GROUP BY text_no, label
),
classifier_results AS (
    SELECT text, lower(min(label) FILTER (total = best)) AS model_label, 1 / sum(exp(total - best)) AS model_conf,
           CASE model_label WHEN 'positive' THEN model_conf WHEN 'negative' THEN -model_conf ELSE 0 END AS model_signed
    FROM label_totals JOIN numbered_texts USING (text_no)
    GROUP BY text
),
fresh_scores AS (
    SELECT kind, id, lex_pos, lex_neg, lex_neu, lex_compound, TIMESTAMPTZ '2024-03-01 00:00:00+00' AS scored_at
    FROM items JOIN lexicon_results USING (text)
),
-- Archive lines with their outcome.
archive AS (
    SELECT line_id, doc,
           CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                WHEN json_type(doc, 'id') IS DISTINCT FROM 'VARCHAR' OR (doc ->> 'id') = '' THEN 'bad_id'
                WHEN coalesce(json_type(doc, 'created_utc'), '') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'bad_time'
                WHEN json_type(doc, 'score') NOT IN ('BIGINT', 'UBIGINT', 'NULL') THEN 'bad_counter'
                WHEN json_type(doc, 'num_comments') NOT IN ('BIGINT', 'UBIGINT', 'NULL') THEN 'bad_counter'
                ELSE 'accepted' END AS outcome
    FROM (SELECT line_id, if(json_valid(line), line, NULL)::JSON AS doc FROM archive_lines)
),
archived_posts AS (
    SELECT line_id, doc ->> 'id' AS id, doc ->> 'community' AS community, doc ->> 'author' AS author,
           coalesce(doc ->> 'title', '') AS title, coalesce(doc ->> 'selftext', '') AS selftext,
           coalesce(doc ->> 'url', '') AS url, coalesce(doc ->> 'permalink', '') AS permalink,
           coalesce(try_cast(doc ->> 'score' AS BIGINT), 0) AS score,
           coalesce(try_cast(doc ->> 'num_comments' AS BIGINT), 0) AS num_comments,
           to_timestamp(try_cast(doc ->> 'created_utc' AS DOUBLE)) AS created_at
    FROM archive
    WHERE outcome = 'accepted'
),
-- Symbol lists. Lines are split before they are decoded, because DuckDB lets a bad byte swallow a separator.
feed_rows AS (
    SELECT [decode(field::BLOB, 'replace') FOR field IN string_split(line::VARCHAR, '|')] AS fields,
           first(fields) OVER file AS header
    FROM symbol_feed_lines
    WINDOW file AS (PARTITION BY feed ORDER BY line_no)
    QUALIFY row_number() OVER file > 1
),
whitelist AS (
    SELECT DISTINCT regexp_extract(upper(regexp_replace(
               fields[list_position(header, 'Symbol')], '^[\p{Z}\t-\r\x{85}]+|[\p{Z}\t-\r\x{85}]+$', '', 'g'
           ).replace('ß', 'ss')), '^[^./-]*') AS ticker
    FROM feed_rows
    WHERE NOT list_has_any(
              [fields[list_position(header, flag)] FOR flag IN ['ETF', 'Test Issue', 'NextShares']], ['Y', 'y']
          )
      AND regexp_full_match(ticker, '\p{L}{1,5}')
),
stop_list AS (SELECT DISTINCT symbol AS ticker FROM stop_symbols WHERE symbol IS NOT NULL)
