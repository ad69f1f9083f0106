WITH articles AS (
    SELECT user_id, first_ts, min(ts_ms) FILTER (starts_with(url, '/article/')) AS article
    FROM clicks GROUP BY ALL
),
baskets AS (
    SELECT articles.*, min(ts_ms) FILTER (url = '/basket' AND ts_ms > article) AS basket
    FROM clicks JOIN articles USING (user_id, first_ts) GROUP BY ALL
),
checkouts AS (
    SELECT baskets.*, min(ts_ms) FILTER (url = '/pay' AND ts_ms > basket) AS pay
    FROM clicks JOIN baskets USING (user_id, first_ts) GROUP BY ALL
),
reached AS (
    SELECT checkouts.*, min(ts_ms) FILTER (url = '/pay/done' AND ts_ms > pay) AS paid
    FROM clicks JOIN checkouts USING (user_id, first_ts) GROUP BY ALL
)
SELECT epoch_ms(first_ts)::DATE AS session_day, step, count(reached_at) AS sessions,
    count(DISTINCT user_id) FILTER (reached_at IS NOT NULL) AS users
FROM (
    SELECT *, unnest([1, 2, 3, 4]) AS step, unnest([article, basket, pay, paid]) AS reached_at
    FROM reached
)
GROUP BY ALL
