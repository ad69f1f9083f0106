WITH retained AS (SELECT min(broker_time) FROM user_activity)
SELECT * FROM session_results WHERE (session_start_time >= (FROM retained)) IS NOT TRUE
UNION ALL
SELECT user_id, total_clicks, session_start_time FROM topic_sessions
WHERE session_start_time >= (FROM retained) AND length(user_id) <= 255
