SELECT user_id, coalesce(closed.total_clicks, stored.total_clicks) AS total_clicks,
    session_start_time
FROM session_results stored
FULL JOIN (FROM closed_sessions WHERE length(user_id) <= 255) closed
    USING (user_id, session_start_time)
