SELECT property_id, year(month)::INTEGER AS year, count(*)::INTEGER AS feedback_months,
       (count(*) - count(entries))::INTEGER AS malformed_months,
       '{"checkin":' || coalesce(sum(map_from_entries(entries)['checkin']), 0)
       || ',"limpeza":' || coalesce(sum(map_from_entries(entries)['limpeza']), 0)
       || ',"manutencao":' || coalesce(sum(map_from_entries(entries)['manutencao']), 0) || '}' AS complaint_categories
FROM {{current_feedbacks}}
GROUP BY 1, 2
