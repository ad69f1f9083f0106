SELECT user_id, len(lags) AS total_events, lags[(len(lags) + 1) // 2] AS median_lag_ms,
    lags[1] AS min_lag_ms, lags[-1] AS max_lag_ms,
    if(median_lag_ms < 0, 'ahead', 'behind') AS direction
FROM (
    SELECT user_id, list_sort(list(epoch_us(broker_time) // 1000 - ts_ms)) AS lags
    FROM topic_events GROUP BY user_id
)
WHERE abs(median_lag_ms) > 5000
