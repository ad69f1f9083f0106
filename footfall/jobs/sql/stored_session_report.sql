WITH periods AS (
    SELECT *, 'day' AS grain, session_start_time::DATE AS period_start FROM session_results
    UNION ALL SELECT *, 'week', date_trunc('week', session_start_time)::DATE FROM session_results
    UNION ALL SELECT *, 'all', min(session_start_time::DATE) OVER () FROM session_results
)
SELECT grain, period_start, count(*) AS sessions, count(DISTINCT user_id) AS users,
    count(*) - count(total_clicks) AS uncounted_sessions,
    coalesce(sum(total_clicks), 0)::BIGINT AS total_clicks, max(total_clicks) AS max_clicks
FROM periods GROUP BY grain, period_start
