WITH records AS {{sound_close_records}}, checks AS (
    SELECT file_id, line_no, 'gross_revenue' AS column_name, property_id, gross_revenue AS stated,
           coalesce(gross_financial_revenue, gross_booking_revenue) AS expected
    FROM records
    UNION ALL
    SELECT file_id, line_no, 'net_revenue', property_id, net_revenue,
           round(gross_financial_revenue::DECIMAL(30, 2) * (100 - platform_fee_pct) * 0.01 - extra_cost, 2)
    FROM records
    UNION ALL
    SELECT file_id, line_no, 'occupancy_pct', property_id, occupancy_pct,
           round(occupied_days::HUGEINT * 100000 // 30 * 0.001, 2)
    FROM records
    UNION ALL
    SELECT file_id, line_no, 'margin_pct', property_id, margin_pct,
           round((net_revenue * 100)::HUGEINT * 100000 // nullif(gross_revenue * 100, 0)::HUGEINT * 0.001, 2)
    FROM records
    WHERE gross_revenue > 0
)
SELECT * REPLACE (expected::DECIMAL(18, 2) AS expected) FROM checks WHERE stated <> expected
