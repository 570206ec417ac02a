-- The records of sound close exports with the loader's defaults.
SELECT * REPLACE (
    coalesce(num_reservations, 0) AS num_reservations,
    coalesce(occupied_days, 0) AS occupied_days,
    CASE WHEN 'platform_fee_pct' IN header THEN platform_fee_pct ELSE 0 END AS platform_fee_pct,
    CASE WHEN 'extra_cost' IN header THEN extra_cost ELSE 0 END AS extra_cost,
    CASE WHEN 'gross_revenue' IN header THEN gross_revenue ELSE 0 END AS gross_revenue,
    CASE WHEN 'net_revenue' IN header THEN net_revenue ELSE 0 END AS net_revenue,
    CASE WHEN 'margin_pct' IN header THEN margin_pct ELSE 0 END AS margin_pct
)
FROM {{sound_close_records}}
