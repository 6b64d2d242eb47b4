-- The cleaned forms of the input tables, which the statements beside the jobs build on.
WITH clean_ratings AS (
    SELECT user_id, item_id, max(rating) AS rating
    FROM ratings
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating BETWEEN 1 AND 5
    GROUP BY ALL
),
likes AS (
    SELECT user_id, item_id FROM clean_ratings WHERE rating >= 4
),
labelled_ratings AS (
    SELECT *, if(('0x' || md5(concat_ws(':', 42, user_id, item_id))[1:8])::BIGINT % 100 < 80, 'train', 'test') AS split
    FROM clean_ratings
),
valid_events AS (
    SELECT DISTINCT *
    FROM rating_events
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND event_time IS NOT NULL
        AND (kind = 'delete' OR (kind = 'rate' AND rating BETWEEN 1 AND 5))
),
rate_events AS (
    SELECT * FROM valid_events WHERE kind = 'rate'
),
pair_states AS (
    SELECT * FROM valid_events
    QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY event_time DESC, event_id DESC) = 1
),
user_vectors AS (
    SELECT user_id, features::DOUBLE[] AS u
    FROM user_factors
    WHERE len(features) = 12 AND len([x FOR x IN features IF isfinite(x)]) = 12
),
item_vectors AS (
    SELECT item_id, features::DOUBLE[] AS v
    FROM item_factors
    WHERE len(features) = 12 AND len([x FOR x IN features IF isfinite(x)]) = 12
),
item_directions AS (
    SELECT item_id, [x / sqrt(list_sum([y * y FOR y IN v])) FOR x IN v] AS v
    FROM item_vectors
    WHERE len([x FOR x IN v IF x <> 0]) > 0
),
item_genres AS (
    SELECT DISTINCT item_id, available, lower(trim(tag, ' ')) AS genre
    FROM (SELECT item_id, available, unnest(genres) AS tag FROM item_catalog)
    WHERE trim(tag, ' ') <> ''
),
valid_candidates AS (
    SELECT user_id, item_id, round(max(score), 6) + 0.0 AS score
    FROM candidates
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(score)
    GROUP BY user_id, item_id
),
lists AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id)::INT AS rank
    FROM valid_candidates
    QUALIFY rank <= 10
),
list_values AS (
    SELECT 'user:' || user_id AS key, string_agg(printf('%d:%.6f', item_id, score), ',' ORDER BY rank) AS value
    FROM lists
    GROUP BY user_id
),
user_keys AS (
    SELECT store_key, store_value, try_cast(store_key[6:] AS BIGINT) AS user_id
    FROM store_entries
    WHERE store_key = 'user:' || try_cast(store_key[6:] AS BIGINT)
),
sound_entries AS (
    SELECT *, try_cast(split_part(entry, ':', 1) AS BIGINT) AS item_id
    FROM (
        SELECT user_id, unnest(entries) AS entry, generate_subscripts(entries, 1)::INT AS position
        FROM (SELECT user_id, string_split(store_value, ',') AS entries FROM user_keys)
    )
    WHERE regexp_full_match(entry, '-?[0-9]+:-?[0-9]+\.[0-9]+') AND item_id::VARCHAR = split_part(entry, ':', 1)
),
parsed_lines AS (
    SELECT
        line_id,
        file_name,
        len(fields)::INT AS n_fields,
        if(regexp_full_match(fields[1], '[0-9]+'), try_cast(fields[1] AS BIGINT), NULL) AS user_id,
        if(regexp_full_match(fields[2], '[0-9]+'), try_cast(fields[2] AS BIGINT), NULL) AS item_id,
        if(regexp_full_match(fields[3], '[0-9]+(\.[0-9]+)?'), try_cast(fields[3] AS DOUBLE), NULL) AS rating,
        CASE
            WHEN fields = [''] THEN 'blank'
            WHEN n_fields <> 3 THEN 'field_count'
            WHEN user_id IS NULL OR item_id IS NULL THEN 'bad_id'
            WHEN rating IS NULL OR rating NOT BETWEEN 1 AND 5 THEN 'bad_rating'
        END AS reason
    FROM (
        SELECT *, [trim(piece, ' ' || chr(9) || chr(13)) FOR piece IN string_split(raw_line, '::')] AS fields
        FROM rating_lines
    )
)
