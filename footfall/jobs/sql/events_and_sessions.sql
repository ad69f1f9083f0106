WITH
-- Instants are read as UTC wall-clock times, so that nothing depends on a time zone setting.
user_activity AS (
    SELECT * REPLACE (make_timestamp(epoch_us(broker_time)) AS broker_time) FROM user_activity
),
session_results AS (
    SELECT * REPLACE (make_timestamp(epoch_us(session_start_time)) AS session_start_time)
    FROM session_results
),
session_deliveries AS (
    SELECT * REPLACE (make_timestamp(epoch_us(session_start_time)) AS session_start_time)
    FROM session_deliveries
),
aggregated_counts AS (
    SELECT * REPLACE (make_timestamp(epoch_us(window_end_time)) AS window_end_time)
    FROM aggregated_counts
),
-- Bytes that are not UTF-8 are cut into whole characters and longest broken starts of one.
lines AS (
    SELECT *, coalesce(try(decode(record_value)), array_to_string([
        coalesce(try(decode(unhex(part))), chr(65533))
        FOR part IN regexp_extract_all(hex(record_value),
            '(?:C[2-9A-F]|D.)[89AB].'
            || '|(?:E0[AB].|ED[89].|E[1-9ABCEF][89AB].)(?:[89AB].)?'
            || '|(?:F0[9AB].|F48.|F[1-3][89AB].)(?:[89AB].){0,2}|..')
    ], '')) AS line
    FROM user_activity
),
split_lines AS (
    SELECT *, [
        regexp_replace(field, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
        FOR field IN string_split(rtrim(line, ','), ',')
    ] AS fields
    FROM lines
),
decoded AS (
    SELECT *, fields[1] AS user_id, fields[3] AS url,
        CASE WHEN regexp_full_match(fields[2], '[+-]?[0-9]+')
            THEN try_cast(fields[2] AS BIGINT) END AS ts_ms,
        CASE WHEN line IS NULL THEN 'error'
            WHEN len(fields) <> 3 THEN 'malformed'
            WHEN ts_ms IS NULL THEN 'error'
            WHEN ts_ms NOT BETWEEN -9223372036854775 AND 9223372036854775 THEN 'out_of_range'
        END AS reason
    FROM split_lines
),
topic_events AS (SELECT * FROM decoded WHERE reason IS NULL),
stream_events AS (SELECT * FROM topic_events WHERE ts_ms > 0),
watermark AS (SELECT max(ts_ms) - 5000 AS ms FROM stream_events),
logged_events AS (
    SELECT * FROM activity_events
    WHERE user_id IS NOT NULL AND url IS NOT NULL
        AND ts_ms BETWEEN -9223372036854775 AND 9223372036854775
),
topic_sessions AS (
    SELECT user_id, first_ts, max(ts_ms) AS last_ts, count(*) AS total_clicks,
        make_timestamp(first_ts * 1000) AS session_start_time
    FROM (
        SELECT *, max(if(pause <= 5000, NULL, ts_ms))
            OVER (PARTITION BY user_id ORDER BY ts_ms) AS first_ts
        FROM (
            SELECT *, ts_ms - lag(ts_ms) OVER (PARTITION BY user_id ORDER BY ts_ms) AS pause
            FROM topic_events
        )
    )
    GROUP BY user_id, first_ts
),
stream_sessions AS (
    SELECT user_id, first_ts, max(ts_ms) AS last_ts, count(*) AS total_clicks,
        make_timestamp(first_ts * 1000) AS session_start_time
    FROM (
        SELECT *, max(if(pause <= 5000, NULL, ts_ms))
            OVER (PARTITION BY user_id ORDER BY ts_ms) AS first_ts
        FROM (
            SELECT *, ts_ms - lag(ts_ms) OVER (PARTITION BY user_id ORDER BY ts_ms) AS pause
            FROM stream_events
        )
    )
    GROUP BY user_id, first_ts
),
closed_sessions AS (SELECT * FROM stream_sessions WHERE last_ts + 5000 <= (FROM watermark)),
clicks AS (
    SELECT *, row_number() OVER in_session AS click_number,
        lead(url) OVER in_session AS next_url, lead(ts_ms) OVER in_session - ts_ms AS dwell_ms
    FROM (
        SELECT *, max(opening) OVER (PARTITION BY user_id ORDER BY place) AS first_ts
        FROM (
            SELECT *, row_number() OVER in_order AS place,
                if(ts_ms - lag(ts_ms) OVER in_order <= 5000, NULL, ts_ms) AS opening
            FROM logged_events WINDOW in_order AS (PARTITION BY user_id ORDER BY ts_ms, url)
        )
    )
    WINDOW in_session AS (PARTITION BY user_id, first_ts ORDER BY place)
),
logged_sessions AS (
    SELECT user_id, first_ts, max(ts_ms) AS last_ts, count(*) AS total_clicks,
        last_ts - first_ts AS duration_ms, epoch_ms(first_ts)::DATE AS session_day
    FROM clicks GROUP BY user_id, first_ts
),
valid_deliveries AS (
    SELECT * FROM session_deliveries WHERE length(user_id) <= 255 AND session_start_time IS NOT NULL
)
