SELECT url AS from_url, next_url AS to_url, count(*) AS transitions,
    count(DISTINCT user_id) AS users,
    count(*) / sum(count(*)) OVER (PARTITION BY url) AS probability
FROM clicks WHERE next_url IS NOT NULL GROUP BY url, next_url
