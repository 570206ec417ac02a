WITH classed AS (
    SELECT table_name,
           CASE WHEN property_id IS NULL OR month IS NULL OR month < '0001'
                     OR NOT regexp_full_match(month, '[0-9]{4}-(0[1-9]|1[0-2])') THEN 'bad_key'
                WHEN property_id NOT IN (SELECT property_id FROM rental_properties) THEN 'orphan'
                WHEN id < max(id) OVER (PARTITION BY table_name, property_id, month) THEN 'superseded'
                ELSE 'stored' END AS class
    FROM {{all_deliveries}}
    UNION ALL SELECT 'rental_properties', 'stored' FROM rental_properties
)
SELECT table_name, count(*) FILTER (class = 'stored') AS stored_rows,
       count(*) FILTER (class = 'superseded') AS superseded_rows, count(*) FILTER (class = 'orphan') AS orphan_rows,
       count(*) FILTER (class = 'bad_key') AS bad_key_rows
FROM (VALUES ('rental_properties'), ('bookings'), ('financials'), ('feedbacks')) names (table_name)
LEFT JOIN classed USING (table_name)
GROUP BY table_name
