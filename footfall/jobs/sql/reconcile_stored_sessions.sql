SELECT user_id, session_start_time,
    CASE WHEN stored.user_id IS NULL THEN 'missing' WHEN replayed.user_id IS NULL THEN 'stale'
        ELSE 'wrong_count' END AS status,
    stored.total_clicks AS stored_clicks, replayed.total_clicks AS replayed_clicks
FROM session_results stored FULL JOIN topic_sessions replayed USING (user_id, session_start_time)
WHERE session_start_time >= (SELECT min(broker_time) FROM user_activity)
    AND (stored_clicks = replayed_clicks) IS NOT TRUE
