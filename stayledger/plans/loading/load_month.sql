WITH picks AS (
    SELECT file_id FROM {{select_month_batch}} JOIN {{file_verdicts}} USING (file_id) WHERE verdict = 'ok'
), closed AS (
    SELECT * FROM {{loadable_close_records}} WHERE file_id IN (FROM picks)
), known AS (
    SELECT property_id FROM rental_properties UNION SELECT property_id FROM closed
), offered AS (
    SELECT * FROM {{feedback_records}} WHERE file_id IN (FROM picks)
), candidates AS (
    SELECT 'bookings' AS table_name, property_id, month, gross_revenue AS figure, modified_at, file_id FROM closed
    UNION ALL SELECT 'financials', property_id, month, net_revenue, modified_at, file_id FROM closed
    UNION ALL SELECT 'feedbacks', property_id, month, avg_rating, modified_at, file_id FROM offered
    WHERE file_id NOT IN (SELECT file_id FROM offered ANTI JOIN known USING (property_id))
    UNION ALL
    SELECT *, NULL, NULL
    FROM (
        SELECT 'bookings', property_id, month, gross_revenue FROM {{current_bookings}}
        UNION ALL SELECT 'financials', property_id, month, net_revenue FROM {{current_financials}}
        UNION ALL SELECT 'feedbacks', property_id, month, avg_rating FROM {{current_feedbacks}}
    ) SEMI JOIN rental_properties USING (property_id)
), stored AS (
    SELECT * FROM candidates
    QUALIFY row_number() OVER (
        PARTITION BY table_name, property_id, month ORDER BY modified_at DESC NULLS LAST, file_id DESC
    ) = 1
)
SELECT table_name, month, count(*) AS row_count, coalesce(sum(figure), 0)::DECIMAL(28, 2) AS total
FROM stored
GROUP BY table_name, month
UNION ALL SELECT 'rental_properties', NULL, count(*), NULL FROM known
