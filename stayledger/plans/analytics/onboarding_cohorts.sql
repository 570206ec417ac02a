WITH active AS (
    SELECT * FROM {{monthly_close}} WHERE num_reservations > 0
), cohorts AS (
    SELECT property_id, min(month) AS cohort_month, count(*) OVER (PARTITION BY min(month)) AS cohort_size
    FROM active
    GROUP BY property_id
)
SELECT cohort_month, date_diff('month', cohort_month, month)::INTEGER AS age_months, cohort_size,
       count(*) AS active_properties,
       round(count(*) * 100000 // cohort_size * 0.001, 2)::DECIMAL(18, 2) AS retention_pct,
       coalesce(sum(gross_revenue), 0)::DECIMAL(28, 2) AS total_gross
FROM active JOIN cohorts USING (property_id)
GROUP BY cohort_month, age_months, cohort_size
