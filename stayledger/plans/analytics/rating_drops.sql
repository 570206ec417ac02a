WITH kept AS (
    SELECT * FROM {{current_feedbacks}} WHERE avg_rating BETWEEN 1 AND 5
), dropped AS (
    SELECT k.id, round((sum(e.avg_rating) * 1000)::HUGEINT // count(*) * 0.001, 2)::DECIMAL(18, 2) AS baseline_rating
    FROM kept k
    JOIN kept e ON e.property_id = k.property_id AND date_diff('month', e.month, k.month) BETWEEN 1 AND 3
    GROUP BY k.id
    HAVING count(*) >= 2 AND sum(e.avg_rating - k.avg_rating - 0.5) >= 0
), loudest AS (
    SELECT id, first(entry.key ORDER BY entry.value DESC, entry.key) AS top_complaint
    FROM (SELECT id, unnest(entries) AS entry FROM kept)
    WHERE entry.value > 0
    GROUP BY id
)
SELECT property_id, month, avg_rating, baseline_rating, top_complaint
FROM kept JOIN dropped USING (id) LEFT JOIN loudest USING (id)
