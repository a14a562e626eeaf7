-- Each month's share of accepted requests.
SELECT CAST(date_trunc('month', timezone('UTC', received_at)) AS DATE) AS month_start,
       count(*) AS requests, count(*) FILTER (NOT accepted) AS refused,
       (requests - refused) / requests AS availability, 1000 * refused <= requests AS meets_target
FROM (SELECT DISTINCT * FROM notifications)
GROUP BY month_start
