WITH counted AS (SELECT *, count(*) OVER (PARTITION BY user_id, first_ts, url) AS views FROM clicks)
SELECT user_id, make_timestamp(first_ts * 1000) AS session_start_time, count(*) AS total_clicks,
    count(DISTINCT url) AS distinct_urls, arg_min(url, click_number) AS entry_url,
    arg_max(url, click_number) AS exit_url, first(url ORDER BY views DESC, url) AS top_url,
    max(dwell_ms) AS longest_pause_ms
FROM counted GROUP BY user_id, first_ts
