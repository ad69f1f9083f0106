WITH distinct_events AS (SELECT DISTINCT user_id, ts_ms, url FROM stream_events),
distinct_sessions AS (
    SELECT user_id, first_ts, max(ts_ms) AS last_ts, count(*) AS total_clicks,
        make_timestamp(first_ts * 1000) AS session_start_time
    FROM (
        SELECT *, max(if(pause <= 5000, NULL, ts_ms))
            OVER (PARTITION BY user_id ORDER BY ts_ms) AS first_ts
        FROM (
            SELECT *, ts_ms - lag(ts_ms) OVER (PARTITION BY user_id ORDER BY ts_ms) AS pause
            FROM distinct_events
        )
    )
    GROUP BY user_id, first_ts
)
SELECT user_id, total_clicks, session_start_time
FROM distinct_sessions WHERE last_ts + 5000 <= (FROM watermark)
