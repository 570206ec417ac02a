SELECT property_id, p.city, p.region AS stored_region, c.region,
       CASE WHEN c.region IS NULL THEN 'unknown_city' WHEN p.region IS NULL THEN 'filled'
            WHEN p.region = c.region THEN 'agrees' ELSE 'corrected' END AS outcome
FROM rental_properties p
LEFT JOIN cities c ON c.city = p.city
