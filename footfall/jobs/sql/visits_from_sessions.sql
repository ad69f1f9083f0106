WITH paused AS (
    SELECT *, first_ts - lag(last_ts) OVER (PARTITION BY user_id ORDER BY first_ts) AS pause
    FROM logged_sessions
)
SELECT user_id, make_timestamp(visit_start * 1000) AS visit_start_time, count(*) AS sessions,
    sum(total_clicks)::BIGINT AS total_clicks, max(last_ts) - visit_start AS duration_ms,
    sum(last_ts - first_ts)::BIGINT AS active_ms, first(pause ORDER BY first_ts) AS away_ms
FROM (
    SELECT *, max(if(pause <= 1800000, NULL, first_ts))
        OVER (PARTITION BY user_id ORDER BY first_ts) AS visit_start
    FROM paused
)
GROUP BY user_id, visit_start
