SELECT if(is_expired, 'week', 'session') AS grain, user_id,
    if(is_expired, date_trunc('week', session_start_time), session_start_time) AS period_start,
    count(*) AS sessions, sum(clicks)::BIGINT AS total_clicks,
    count(*) - count(clicks) AS uncounted_sessions
FROM (
    SELECT user_id, session_start_time, total_clicks AS clicks,
        session_start_time < TIMESTAMP '2025-01-30' AS is_expired
    FROM session_results
)
GROUP BY ALL
