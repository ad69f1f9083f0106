WITH weeks AS (
    SELECT user_id, date_trunc('week', session_start_time)::DATE AS week,
        min(week) OVER (PARTITION BY user_id) AS cohort_week
    FROM session_results
)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_later,
    count(DISTINCT user_id) AS active_users, cohort_users, active_users / cohort_users AS retention
FROM weeks
JOIN (SELECT cohort_week, count(DISTINCT user_id) AS cohort_users FROM weeks GROUP BY ALL)
    USING (cohort_week)
GROUP BY cohort_week, weeks_later, cohort_users
