SELECT property_id, month, city, gross_revenue, count(*) OVER peers AS peer_count,
       rank() OVER (PARTITION BY month, city ORDER BY gross_revenue DESC) AS city_rank,
       median(gross_revenue::DECIMAL(20, 4)) OVER peers AS median_gross,
       (gross_revenue - median_gross)::DECIMAL(20, 4) AS above_median
FROM {{monthly_close}}
WHERE gross_revenue IS NOT NULL AND city IS NOT NULL
WINDOW peers AS (PARTITION BY month, city)
