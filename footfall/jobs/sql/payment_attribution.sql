WITH visits AS (
    SELECT user_id, first_ts, arg_min(url, click_number) AS entry_url,
        bool_or(url = '/pay/done') AS pays
    FROM clicks GROUP BY ALL
),
touches AS (
    SELECT v.*, paid.first_ts AS paid_ts, count(*) OVER journey AS length,
        min(v.first_ts) OVER journey AS begin_ts
    FROM visits v ASOF JOIN (FROM visits WHERE pays) paid
        ON v.user_id = paid.user_id AND v.first_ts <= paid.first_ts
    WHERE paid.first_ts - v.first_ts <= 604800000
    WINDOW journey AS (PARTITION BY v.user_id, paid.first_ts)
)
SELECT entry_url, count(DISTINCT (user_id, paid_ts)) AS journeys,
    count(*) FILTER (first_ts = begin_ts) AS first_touch,
    count(*) FILTER (first_ts = paid_ts) AS last_touch, sum(1 / length) AS linear_credit
FROM touches GROUP BY entry_url
