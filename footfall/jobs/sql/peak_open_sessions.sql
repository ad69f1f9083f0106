WITH edges AS (
    SELECT epoch_ms(first_ts) AS instant, 1 AS change FROM logged_sessions
    UNION ALL SELECT epoch_ms(last_ts + 5000), -1 FROM logged_sessions
    UNION ALL SELECT unnest(generate_series(
        date_trunc('hour', epoch_ms(first_ts)), epoch_ms(last_ts + 5000), INTERVAL 1 HOUR
    )), 0 FROM logged_sessions
),
levels AS (SELECT *, sum(change) OVER (ORDER BY instant)::BIGINT AS open FROM edges)
SELECT date_trunc('hour', instant) AS hour_start, max(open) AS peak_open,
    first(instant ORDER BY open DESC, instant) AS peak_time,
    count(*) FILTER (change = 1) AS started_sessions
FROM levels GROUP BY hour_start HAVING peak_open > 0
