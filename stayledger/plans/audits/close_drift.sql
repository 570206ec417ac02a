WITH all_bookings AS (FROM bookings), all_financials AS (FROM financials), scheduled AS (
    WITH bookings AS (
        FROM all_bookings WHERE created_at < TRY_CAST(month || '-01' AS DATE) + INTERVAL '1 month 2 hours'
    ), financials AS (
        FROM all_financials WHERE created_at < TRY_CAST(month || '-01' AS DATE) + INTERVAL '1 month 2 hours'
    )
    FROM {{monthly_close}}
)
SELECT f.month, count(s.property_id) AS scheduled_rows, count(*) AS final_rows,
       count(s.property_id) FILTER (
           s.gross_revenue IS DISTINCT FROM f.gross_revenue OR s.net_revenue IS DISTINCT FROM f.net_revenue
       ) AS restated_rows,
       coalesce(sum(s.gross_revenue), 0)::DECIMAL(28, 2) AS scheduled_gross,
       coalesce(sum(f.gross_revenue), 0)::DECIMAL(28, 2) AS final_gross,
       coalesce(sum(s.net_revenue), 0)::DECIMAL(28, 2) AS scheduled_net,
       coalesce(sum(f.net_revenue), 0)::DECIMAL(28, 2) AS final_net
FROM {{monthly_close}} f
LEFT JOIN scheduled s ON s.property_id = f.property_id AND s.month = f.month
GROUP BY f.month
