SELECT property_id, p.city, c.city AS matched_city, c.region AS matched_region,
       coalesce(c.city IN ('São Paulo', 'Rio de Janeiro'), false) AS changes_fee
FROM rental_properties p
LEFT JOIN cities c ON lower(strip_accents(trim(c.city, ' '))) = lower(strip_accents(trim(p.city, ' ')))
WHERE p.city IS NOT NULL AND p.city NOT IN (SELECT city FROM cities)
QUALIFY row_number() OVER (PARTITION BY property_id ORDER BY c.city) = 1
