SELECT user_id, total_clicks, session_start_time FROM closed_sessions WHERE length(user_id) <= 255
