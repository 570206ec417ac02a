WITH source AS {{newest_close_records}}, compared AS (
    SELECT 'bookings' AS table_name, month, t.id, s.gross_revenue AS new_gross, t.gross_revenue AS old_gross,
           (s.num_reservations, s.occupied_days, s.gross_revenue)
               IS NOT DISTINCT FROM (t.num_reservations, t.occupied_days, t.gross_revenue) AS same
    FROM source s LEFT JOIN {{current_bookings}} t USING (property_id, month)
    UNION ALL
    SELECT 'financials', month, t.id, s.gross_revenue, t.gross_revenue,
           (s.platform_fee_pct, s.extra_cost, s.gross_revenue, s.net_revenue)
               IS NOT DISTINCT FROM (t.platform_fee_pct, t.extra_cost, t.gross_revenue, t.net_revenue)
    FROM source s LEFT JOIN {{current_financials}} t USING (property_id, month)
)
SELECT table_name, month, count(*) FILTER (id IS NULL) AS inserted, count(id) FILTER (NOT same) AS updated,
       count(id) FILTER (same) AS unchanged,
       sum(coalesce(new_gross, 0) - coalesce(old_gross, 0))::DECIMAL(28, 2) AS gross_change
FROM compared
GROUP BY table_name, month
