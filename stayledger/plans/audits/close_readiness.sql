SELECT month, count(*) AS row_count, count(*) FILTER (f.id IS NULL) AS without_financials,
       count(*) FILTER (v.id IS NULL) AS without_feedback, count(*) FILTER (c.gross_revenue IS NULL) AS without_gross,
       count(*) FILTER (occupied_days < 0 OR occupied_days > day(last_day(month))) AS impossible_days,
       count(*) FILTER (num_reservations = 0 AND c.gross_revenue > 0) AS revenue_without_stays,
       count(*) FILTER (avg_rating < 1 OR avg_rating > 5) AS ratings_out_of_range,
       count(v.id) FILTER (complaint_categories IS NULL) AS malformed_complaints,
       count(*) FILTER (c.net_revenue < 0 AND coalesce(c.gross_revenue, 0) <= 0) AS losses_without_margin
FROM {{monthly_close}} c
LEFT JOIN {{current_financials}} f USING (property_id, month)
LEFT JOIN {{current_feedbacks}} v USING (property_id, month)
GROUP BY month
