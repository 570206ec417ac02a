WITH closed AS {{monthly_close}}, losses AS (
    SELECT *, date_diff('month', lag(month) OVER (PARTITION BY property_id ORDER BY month), month) AS gap
    FROM closed
    WHERE net_revenue < 0
), numbered AS (
    SELECT *, count(*) FILTER (gap > 1) OVER (PARTITION BY property_id ORDER BY month) AS streak FROM losses
)
SELECT property_id, min(month) AS first_month, max(month) AS last_month, count(*)::INTEGER AS months,
       sum(net_revenue)::DECIMAL(28, 2) AS total_net, max(month) = (SELECT max(month) FROM closed) AS is_ongoing
FROM numbered
GROUP BY property_id, streak
HAVING count(*) >= 2
