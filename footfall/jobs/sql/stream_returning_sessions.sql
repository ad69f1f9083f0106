SELECT closed.user_id, closed.total_clicks, closed.session_start_time,
    count(stored.user_id) AS stored_sessions, max(stored.session_start_time) AS last_stored_start
FROM closed_sessions closed
LEFT JOIN session_results stored
    ON stored.user_id = closed.user_id AND stored.session_start_time < closed.session_start_time
GROUP BY ALL
