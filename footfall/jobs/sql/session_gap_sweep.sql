WITH gaps AS (SELECT [1000, 5000, 30000, 300000, 1800000, 21600000]::BIGINT[] AS candidates),
paused AS (
    SELECT *, unnest((FROM gaps)) AS gap_ms
    FROM (
        SELECT *, ts_ms - lag(ts_ms) OVER (PARTITION BY user_id ORDER BY ts_ms) AS pause
        FROM logged_events
    )
),
swept AS (
    SELECT gap_ms, count(*) AS events, max(ts_ms) - first_ts AS duration_ms
    FROM (
        SELECT *, max(if(pause <= gap_ms, NULL, ts_ms))
            OVER (PARTITION BY gap_ms, user_id ORDER BY ts_ms) AS first_ts
        FROM paused
    )
    GROUP BY gap_ms, user_id, first_ts
)
SELECT gap_ms, count(events) AS sessions, count(*) FILTER (events = 1) AS single_click_sessions,
    coalesce(max(events), 0) AS max_clicks,
    coalesce(sum(duration_ms), 0)::BIGINT AS total_duration_ms
FROM (SELECT unnest(candidates) AS gap_ms FROM gaps) LEFT JOIN swept USING (gap_ms) GROUP BY gap_ms
