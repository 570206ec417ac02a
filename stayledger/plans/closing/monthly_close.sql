-- DuckDB divides decimals as doubles, so here and elsewhere ratios are taken in whole cents.
WITH joined AS (
    SELECT property_id, owner_name, city, state, region, status, month, num_reservations,
           b.gross_revenue AS gross_booking_revenue, occupied_days, platform_fee_pct, extra_cost,
           f.gross_revenue AS gross_financial_revenue, net_revenue,
           coalesce(f.gross_revenue, b.gross_revenue) AS gross_revenue
    FROM rental_properties
    JOIN {{current_bookings}} b USING (property_id)
    LEFT JOIN {{current_financials}} f USING (property_id, month)
)
SELECT *,
       round(occupied_days::HUGEINT * 100000 // 30 * 0.001, 2)::DECIMAL(18, 2) AS occupancy_pct,
       CASE WHEN gross_revenue > 0 THEN
           round((net_revenue * 100)::HUGEINT * 100000 // (gross_revenue * 100)::HUGEINT * 0.001, 2)::DECIMAL(18, 2)
       END AS margin_pct
FROM joined
