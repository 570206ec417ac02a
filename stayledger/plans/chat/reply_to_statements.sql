WITH shown AS (
    SELECT * FROM {{monthly_consolidated}} WHERE gross_revenue > 0
    ORDER BY gross_revenue DESC, property_id, month LIMIT 5
), digest AS (
    SELECT string_agg(
        'property_id: ' || property_id || '; month: ' || month || '; gross_revenue: ' || gross_revenue
        || '; avg_rating: ' || coalesce(avg_rating::VARCHAR, 'None'),
        chr(10) ORDER BY gross_revenue DESC, property_id, month
    ) AS text
    FROM shown
)
SELECT 1 AS statement_no,
       coalesce('```' || CASE WHEN length(text) > 1900 THEN left(text, 1900) || chr(10) || '...' ELSE text END || '```',
                'Nenhum resultado encontrado.') AS reply
FROM digest
UNION ALL VALUES
    (2, 'Nenhum resultado encontrado.'),
    (3, 'Consulta não permitida: tabela não autorizada.'),
    (4, 'Consulta não permitida: coluna não autorizada.'),
    (5, 'Erro ao processar a consulta: Only SELECT queries are allowed.')
