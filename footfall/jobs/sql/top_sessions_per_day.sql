SELECT session_start_time::DATE AS session_day,
    row_number() OVER (
        PARTITION BY session_day ORDER BY total_clicks DESC, session_start_time, user_id
    )::INTEGER AS place,
    user_id, session_start_time, total_clicks
FROM session_results WHERE total_clicks IS NOT NULL QUALIFY place <= 10
