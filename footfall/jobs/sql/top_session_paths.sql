SELECT row_number() OVER (ORDER BY count(*) DESC, len(path), path)::INTEGER AS place, path,
    count(*) AS sessions, count(DISTINCT user_id) AS users
FROM (
    SELECT user_id, list(url ORDER BY click_number) AS path FROM clicks GROUP BY user_id, first_ts
)
WHERE len(path) >= 2 GROUP BY path QUALIFY place <= 100
