WITH dated AS (
  SELECT user_id, date_trunc('month', rated_at)::DATE AS rating_month,
    min(rating_month) OVER (PARTITION BY user_id) AS cohort_month
  FROM ({{timed_ratings}})
  WHERE user_id IS NOT NULL AND rated_at > TIMESTAMP '1970-01-01'
), cohorts AS (
  SELECT cohort_month, count(DISTINCT user_id) AS cohort_users FROM dated GROUP BY cohort_month
)
SELECT cohort_month, date_diff('month', cohort_month, rating_month) AS months_since, cohort_users,
  count(DISTINCT user_id) AS active_users, count(*) AS ratings,
  active_users / cohort_users AS retention
FROM dated JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_users
