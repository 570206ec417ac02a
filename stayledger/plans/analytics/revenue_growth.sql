WITH closed AS (
    SELECT property_id, month, gross_revenue, (gross_revenue * 100)::HUGEINT AS cents FROM {{monthly_close}}
)
SELECT c.property_id, c.month, c.gross_revenue, m.gross_revenue AS previous_month_gross,
       y.gross_revenue AS previous_year_gross,
       CASE WHEN m.cents > 0 THEN round((c.cents - m.cents) * 100000 // m.cents * 0.001, 2)::DECIMAL(18, 2) END
           AS month_change_pct,
       CASE WHEN y.cents > 0 THEN round((c.cents - y.cents) * 100000 // y.cents * 0.001, 2)::DECIMAL(18, 2) END
           AS year_change_pct
FROM closed c
LEFT JOIN closed m ON m.property_id = c.property_id AND m.month = c.month - INTERVAL 1 MONTH
LEFT JOIN closed y ON y.property_id = c.property_id AND y.month = c.month - INTERVAL 12 MONTH
