WITH all_bookings AS (FROM bookings), all_financials AS (FROM financials), all_feedbacks AS (FROM feedbacks),
late_months AS (
    SELECT DISTINCT TRY_CAST(month || '-01' AS DATE) AS month
    FROM {{all_deliveries}}
    WHERE created_at >= TIMESTAMP '2026-01-01 02:00:00' AND regexp_full_match(month, '[0-9]{4}-(0[1-9]|1[0-2])')
), exported AS (
    SELECT 1 AS run_no, *
    FROM (
        WITH bookings AS (FROM all_bookings WHERE (created_at >= TIMESTAMP '2026-01-01 02:00:00') IS NOT TRUE),
             financials AS (FROM all_financials WHERE (created_at >= TIMESTAMP '2026-01-01 02:00:00') IS NOT TRUE),
             feedbacks AS (FROM all_feedbacks WHERE (created_at >= TIMESTAMP '2026-01-01 02:00:00') IS NOT TRUE)
        FROM {{exported_figures}}
    )
    UNION ALL
    SELECT 2, * FROM {{exported_figures}} WHERE month IN (FROM late_months)
), loaded AS (
    SELECT *, min(run_no) OVER (PARTITION BY table_name, property_id, month) = run_no AS is_new,
           max(run_no) OVER (PARTITION BY table_name, property_id, month) = run_no AS is_final
    FROM exported e
    WHERE EXISTS (
        FROM exported b WHERE b.table_name = 'bookings' AND b.property_id = e.property_id AND b.run_no <= e.run_no
    )
), final_totals AS (
    SELECT table_name, month, sum(figure) AS final_total FROM loaded WHERE is_final GROUP BY ALL
)
SELECT run_no, table_name, month, count(*) FILTER (is_new) AS inserted, count(*) FILTER (NOT is_new) AS replaced,
       coalesce(CASE run_no WHEN 1 THEN sum(figure) ELSE max(final_total) END, 0)::DECIMAL(28, 2) AS total
FROM loaded JOIN final_totals USING (table_name, month)
GROUP BY run_no, table_name, month
