SELECT * FROM session_results ANTI JOIN valid_deliveries USING (user_id, session_start_time)
UNION ALL
SELECT user_id, last(total_clicks ORDER BY delivery_id), session_start_time
FROM valid_deliveries GROUP BY user_id, session_start_time
