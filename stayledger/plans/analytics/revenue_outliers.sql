WITH centred AS (
    SELECT property_id, month, gross_revenue,
           median(gross_revenue::DECIMAL(20, 4)) OVER (PARTITION BY property_id) AS median_gross
    FROM {{monthly_close}}
    WHERE gross_revenue > 0
    QUALIFY count(*) OVER (PARTITION BY property_id) >= 6
)
SELECT *, median(abs(gross_revenue - median_gross)) OVER (PARTITION BY property_id)::DECIMAL(20, 4) AS median_deviation
FROM centred
QUALIFY median_deviation > 0 AND abs(gross_revenue - median_gross) > 5 * median_deviation
