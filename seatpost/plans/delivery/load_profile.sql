-- Each day's users and rates.
WITH dated AS (
    SELECT DISTINCT notification_id, user_id, CAST(timezone('UTC', received_at) AS DATE) AS utc_day,
           time_bucket(INTERVAL 1 SECOND, received_at) AS clock_second
    FROM notifications
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY clock_second) AS in_second,
           count(DISTINCT user_id) OVER (PARTITION BY date_trunc('month', utc_day)) AS in_month
    FROM dated
)
SELECT utc_day, count(*) AS requests, count(DISTINCT user_id) AS daily_users,
       max(in_month) AS monthly_users, count(user_id) / nullif(daily_users, 0) AS per_user,
       requests / 86400 AS mean_per_second, max(in_second) AS peak_per_second,
       first(clock_second ORDER BY in_second DESC, clock_second) AS peak_at
FROM counted
GROUP BY utc_day
