SELECT file_id, modified_at, header, line_no, is_broken, property_id, cell['owner_name'] AS owner_name,
       cell['city'] AS city, cell['state'] AS state, cell['region'] AS region, cell['status'] AS status, month,
       TRY_CAST(split_part(number['num_reservations'], '.', 1) AS INTEGER) AS num_reservations,
       TRY_CAST(number['gross_booking_revenue'] AS DECIMAL(18, 2)) AS gross_booking_revenue,
       TRY_CAST(split_part(number['occupied_days'], '.', 1) AS INTEGER) AS occupied_days,
       TRY_CAST(number['platform_fee_pct'] AS DECIMAL(18, 2)) AS platform_fee_pct,
       TRY_CAST(number['extra_cost'] AS DECIMAL(18, 2)) AS extra_cost,
       TRY_CAST(number['gross_financial_revenue'] AS DECIMAL(18, 2)) AS gross_financial_revenue,
       TRY_CAST(number['net_revenue'] AS DECIMAL(18, 2)) AS net_revenue,
       TRY_CAST(number['gross_revenue'] AS DECIMAL(18, 2)) AS gross_revenue,
       TRY_CAST(number['occupancy_pct'] AS DECIMAL(18, 2)) AS occupancy_pct,
       TRY_CAST(number['margin_pct'] AS DECIMAL(18, 2)) AS margin_pct
FROM {{export_records}}
WHERE dataset = 'consolidated'
