WITH loads AS (
    SELECT load_day, lead(load_day) OVER (ORDER BY load_day) AS next_day
    FROM (SELECT DISTINCT broker_time::DATE AS load_day FROM topic_events)
),
marked AS (
    SELECT load_day, next_day, user_id, ts_ms,
        if(ts_ms - lag(ts_ms) OVER (PARTITION BY load_day, user_id ORDER BY ts_ms) <= 5000,
            NULL, ts_ms) AS opening
    FROM loads JOIN topic_events ON broker_time::DATE <= load_day
),
after_load AS (
    SELECT load_day, next_day, user_id, first_ts, count(*) AS total_clicks
    FROM (
        SELECT *, max(opening) OVER (PARTITION BY load_day, user_id ORDER BY ts_ms) AS first_ts
        FROM marked
    )
    GROUP BY ALL
),
before_load AS (
    SELECT next_day AS load_day, user_id, first_ts, total_clicks AS clicks_before
    FROM after_load WHERE next_day IS NOT NULL
)
SELECT load_day, user_id, make_timestamp(first_ts * 1000) AS session_start_time,
    CASE WHEN clicks_before IS NULL THEN 'insert' WHEN total_clicks IS NULL THEN 'delete'
        ELSE 'update' END AS change_type,
    total_clicks
FROM after_load FULL JOIN before_load USING (load_day, user_id, first_ts)
WHERE total_clicks IS DISTINCT FROM clicks_before
