-- How many notifications went through each sequence of channels.
WITH channels AS (
    SELECT notification_id, channel, min(seq) AS first_seq,
           count(DISTINCT attempt_num) AS tries, bool_or(result = 'SUCCESS') AS succeeded
    FROM delivery_results
    GROUP BY ALL
), journeys AS (
    SELECT string_agg(channel, '>' ORDER BY first_seq) AS channel_path,
           count(*) FILTER (succeeded) AS successes, sum(tries) AS tries
    FROM channels
    GROUP BY notification_id
)
SELECT channel_path, count(*) AS notification_count, count(*) FILTER (successes > 0) AS delivered,
       count(*) FILTER (successes > 1) AS multi_channel, avg(tries) AS mean_attempts
FROM journeys
GROUP BY channel_path
