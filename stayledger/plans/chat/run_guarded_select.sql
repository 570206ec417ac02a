SELECT row_number() OVER (ORDER BY net_revenue, property_id, month)::INTEGER AS row_no,
       property_id, owner_name, city, month, net_revenue, avg_rating
FROM {{monthly_consolidated}}
WHERE avg_rating < 4 AND net_revenue IS NOT NULL
QUALIFY row_no <= 20
