WITH marked AS (
    SELECT *, if(ts <= lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 6 HOUR, NULL, ts)
        AS opening
    FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
)
SELECT user_id, session_start_time, max(ts) + INTERVAL 6 HOUR AS window_end_time,
    (epoch_us(max(ts)) - epoch_us(min(ts))) // 1000 AS duration_ms, count(*) AS total_clicks,
    count(DISTINCT event_type) AS event_types, sum(value) AS total_value
FROM (
    SELECT *, max(opening) OVER (PARTITION BY user_id ORDER BY ts) AS session_start_time FROM marked
)
GROUP BY user_id, session_start_time
