SELECT month, region, count(*) AS property_count, count(*) - count(f.id) AS awaiting_financials,
       coalesce(sum(c.gross_revenue), 0)::DECIMAL(28, 2) AS total_gross,
       coalesce(sum(c.net_revenue), 0)::DECIMAL(28, 2) AS total_net
FROM {{monthly_close}} c
LEFT JOIN {{current_financials}} f USING (property_id, month)
GROUP BY month, region
