WITH all_bookings AS (FROM bookings), all_financials AS (FROM financials)
SELECT month, count(*) AS row_count, coalesce(sum(gross_revenue), 0)::DECIMAL(28, 2) AS total_gross,
       coalesce(sum(net_revenue), 0)::DECIMAL(28, 2) AS total_net
FROM (
    WITH bookings AS (FROM all_bookings WHERE month = '2025-12' OR created_at < TIMESTAMP '2026-01-01 02:00:00'),
         financials AS (FROM all_financials WHERE month = '2025-12' OR created_at < TIMESTAMP '2026-01-01 02:00:00')
    FROM {{monthly_close}}
)
GROUP BY month
