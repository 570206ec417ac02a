WITH kpis AS {{monthly_kpis}}, lines AS (
    SELECT month, 1 AS position, 'Relatório Mensal ' || strftime(month, '%Y-%m') AS text FROM kpis
    UNION ALL SELECT month, 2, 'Gerado em 2026-01-01 02:00' FROM kpis
    UNION ALL SELECT month, 3, 'Top 5 imóveis por faturamento bruto' FROM kpis
    UNION ALL
    SELECT month, 3 + place,
           property_id || ' - ' || coalesce(owner_name, 'None') || ' - R$ ' || coalesce(gross_revenue::VARCHAR, 'nan')
           || ' - Margem ' || coalesce(nullif(margin_pct, 0)::DOUBLE::VARCHAR, '0') || '%'
    FROM {{top_properties}}
    UNION ALL SELECT month, 10, 'KPIs Consolidados' FROM kpis
    UNION ALL SELECT month, 11, 'Receita Bruta Total: R$ ' || total_gross FROM kpis
    UNION ALL SELECT month, 12, 'Receita Líquida Total: R$ ' || total_net FROM kpis
    UNION ALL SELECT month, 13, 'Ocupação Média: ' || coalesce(mean_occupancy_pct::VARCHAR, 'nan') || '%' FROM kpis
)
SELECT month, row_number() OVER (PARTITION BY month ORDER BY position)::INTEGER AS line_no, text FROM lines
