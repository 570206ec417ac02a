WITH judged AS (
    SELECT folder, dataset, file_month AS month, verdict FROM {{named_exports}} JOIN {{file_verdicts}} USING (file_id)
), months AS (
    SELECT folder, unnest(generate_series(
               min(month), (SELECT max(month) FROM judged WHERE verdict = 'ok'), INTERVAL 1 MONTH
           ))::DATE AS month
    FROM judged
    GROUP BY folder
), expected AS (
    SELECT folder, unnest(['consolidated', 'feedbacks']) AS dataset, month FROM months
)
SELECT folder, dataset, month, count(verdict) AS refused_files
FROM expected
LEFT JOIN judged USING (folder, dataset, month)
GROUP BY folder, dataset, month
HAVING count(*) FILTER (verdict = 'ok') = 0
