WITH closed AS {{monthly_close}}, spans AS (
    SELECT c.property_id, c.month, count(*)::INTEGER AS months_closed,
           coalesce(sum(s.gross_revenue), 0)::DECIMAL(28, 2) AS trailing_gross,
           coalesce(sum(s.net_revenue), 0)::DECIMAL(28, 2) AS trailing_net,
           coalesce(sum(s.occupied_days), 0)::BIGINT AS trailing_days,
           (sum(s.net_revenue) FILTER (s.gross_revenue IS NOT NULL) * 100)::HUGEINT AS net_cents,
           (sum(s.gross_revenue) FILTER (s.net_revenue IS NOT NULL) * 100)::HUGEINT AS gross_cents
    FROM closed c
    JOIN closed s ON s.property_id = c.property_id AND date_diff('month', s.month, c.month) BETWEEN 0 AND 11
    GROUP BY c.property_id, c.month
)
SELECT * EXCLUDE (net_cents, gross_cents),
       CASE WHEN gross_cents > 0 THEN round(net_cents * 100000 // gross_cents * 0.001, 2)::DECIMAL(18, 2) END
           AS trailing_margin_pct
FROM spans
