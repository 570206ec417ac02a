SELECT property_id, month, b.gross_revenue AS gross_booking_revenue, f.gross_revenue AS gross_financial_revenue,
       coalesce(f.gross_revenue, b.gross_revenue) AS gross_revenue,
       (f.gross_revenue - b.gross_revenue)::DECIMAL(18, 2) AS difference,
       CASE WHEN f.id IS NULL THEN 'booking_only' WHEN b.id IS NULL THEN 'financial_only'
            WHEN difference IS NULL THEN 'missing_figure' WHEN difference <> 0 THEN 'differs'
            ELSE 'agrees' END AS outcome
FROM {{current_bookings}} b
FULL JOIN {{current_financials}} f USING (property_id, month)
