WITH arrivals AS (
    SELECT table_name, TRY_CAST(month || '-01' AS DATE) AS month, strftime(created_at, '%Y-%m') AS arrival_period,
           date_diff('month', TRY_CAST(month || '-01' AS DATE), created_at)::INTEGER AS lag_months,
           count(*) AS row_count
    FROM {{all_deliveries}}
    WHERE created_at IS NOT NULL AND regexp_full_match(month, '[0-9]{4}-(0[1-9]|1[0-2])') AND month >= '0001'
    GROUP BY ALL
)
SELECT *, round(sum(row_count) OVER (PARTITION BY table_name, month ORDER BY lag_months) * 100000
                // sum(row_count) OVER (PARTITION BY table_name, month) * 0.001, 2)::DECIMAL(18, 2) AS arrived_pct
FROM arrivals
