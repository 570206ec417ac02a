SELECT id, property_id, TRY_CAST(month || '-01' AS DATE) AS month,
       CASE WHEN net_revenue < 0 THEN 'loss' ELSE 'cleared' END AS alert, net_revenue
FROM financials
WHERE property_id IS NOT NULL AND net_revenue IS NOT NULL
  AND regexp_full_match(month, '[0-9]{4}-(0[1-9]|1[0-2])') AND month >= '0001'
QUALIFY (net_revenue < 0) <> lag(net_revenue < 0, 1, false) OVER (PARTITION BY property_id, month ORDER BY id)
