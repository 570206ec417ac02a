WITH recent AS (
    SELECT *, row_number() OVER (PARTITION BY owner_name ORDER BY month DESC, property_id) AS place
    FROM {{monthly_close}}
    LEFT JOIN {{current_feedbacks}} USING (property_id, month)
    QUALIFY place <= 5
), texts AS (
    SELECT owner_name, string_agg(
        'property_id: ' || property_id || '; month: ' || month
        || '; gross_revenue: ' || coalesce(gross_revenue::VARCHAR, 'None')
        || '; avg_rating: ' || coalesce(avg_rating::VARCHAR, 'None')
        || '; summary_ai: ' || coalesce(summary_ai, 'None'),
        chr(10) ORDER BY place
    ) AS text
    FROM recent
    GROUP BY owner_name
)
SELECT owner_name,
       coalesce('```' || CASE WHEN length(text) > 1900 THEN left(text, 1900) || chr(10) || '...' ELSE text END || '```',
                'Nenhum resultado encontrado.') AS digest
FROM (SELECT DISTINCT owner_name FROM rental_properties WHERE owner_name IS NOT NULL)
LEFT JOIN texts USING (owner_name)
