WITH closed AS (
    SELECT user_id || '|' || first_ts AS group_key, total_clicks AS count_value,
        make_timestamp((last_ts + 5000) * 1000) AS window_end_time
    FROM closed_sessions WHERE length(group_key) <= 255
)
SELECT * FROM closed
UNION ALL
SELECT * FROM aggregated_counts ANTI JOIN closed USING (group_key)
