WITH compared AS (
    SELECT delivery_id, row_number() OVER sent = 1 AS is_first,
        total_clicks IS NOT DISTINCT FROM lag(total_clicks) OVER sent AS is_same
    FROM valid_deliveries
    WINDOW sent AS (PARTITION BY user_id, session_start_time ORDER BY delivery_id)
)
SELECT batch_id, count(*) AS deliveries, count(*) FILTER (is_first IS NULL) AS invalid,
    count(*) FILTER (is_first) AS first_sends,
    count(*) FILTER (NOT is_first AND is_same) AS same_resends,
    count(*) FILTER (NOT is_first AND NOT is_same) AS changed_resends
FROM session_deliveries LEFT JOIN compared USING (delivery_id) GROUP BY batch_id
