SELECT session_day, count(*) AS sessions, count(DISTINCT user_id) AS users,
    count(*) FILTER (is_first) AS new_users, sum(total_clicks)::BIGINT AS total_clicks,
    avg((total_clicks = 1)::INTEGER) AS bounce_rate, avg(duration_ms) AS mean_duration_ms,
    list_sort(list(duration_ms))[(count(*) + 1) // 2] AS median_duration_ms
FROM (
    SELECT *, first_ts = min(first_ts) OVER (PARTITION BY user_id) AS is_first FROM logged_sessions
)
GROUP BY session_day
