WITH asked AS (
    SELECT user_id, asked_at, lag(asked_at) OVER (PARTITION BY user_id ORDER BY asked_at) AS asked_before
    FROM (SELECT DISTINCT completion_id, user_id, asked_at FROM completions WHERE user_id IS NOT NULL)
), numbered AS (
    SELECT *, count(*) FILTER (asked_at > asked_before + INTERVAL 30 MINUTE)
                  OVER (PARTITION BY user_id ORDER BY asked_at) AS session
    FROM asked
)
SELECT user_id, min(asked_at) AS first_asked_at, max(asked_at) AS last_asked_at, count(*) AS questions
FROM numbered
GROUP BY user_id, session
