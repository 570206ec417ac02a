WITH years AS (
    SELECT year(month)::INTEGER AS year, property_id, sum(gross_revenue)::DECIMAL(28, 2) AS year_gross
    FROM {{monthly_close}}
    GROUP BY ALL
    HAVING year_gross > 0
)
SELECT year, property_id, row_number() OVER ranking AS place, year_gross,
       sum(year_gross) OVER ranking::DECIMAL(28, 2) AS cumulative_gross,
       round((cumulative_gross * 100)::HUGEINT * 100000
             // (sum(year_gross) OVER (PARTITION BY year) * 100)::HUGEINT * 0.001, 2)::DECIMAL(18, 2)
           AS cumulative_share_pct
FROM years
WINDOW ranking AS (PARTITION BY year ORDER BY year_gross DESC, property_id)
