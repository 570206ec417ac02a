WITH bodies AS MATERIALIZED (
    SELECT DISTINCT payload_id, fetched_at, body FROM feed_payloads WHERE json_valid(body)
), elements AS (
    SELECT payload_id, fetched_at, TRY_CAST((body ->> '$.yearMonth') || '-01' AS DATE) AS month,
           unnest(body -> '$.records[*]') AS record, generate_subscripts(body -> '$.records[*]', 1) AS record_no
    FROM bodies
    WHERE json_type(body, '$.records') = 'ARRAY'
      AND regexp_full_match(body ->> '$.yearMonth', '[0-9]{4}-(0[1-9]|1[0-2])') AND (body ->> '$.yearMonth') >= '0001'
), figures AS (
    SELECT *, list_transform(json_extract(record, ['$.num_reservations', '$.occupied_days', '$.gross_revenue']),
                             lambda value: TRY_CAST(value::VARCHAR AS DECIMAL(38, 18))) AS figure
    FROM elements
    WHERE json_type(record, '$.property_id') = 'VARCHAR'
)
SELECT payload_id, record_no::INTEGER AS record_no, fetched_at, record ->> '$.property_id' AS property_id, month,
       TRY_CAST(trunc(figure[1]) AS INTEGER) AS num_reservations,
       TRY_CAST(trunc(figure[2]) AS INTEGER) AS occupied_days,
       TRY_CAST(round(figure[3], 2) AS DECIMAL(18, 2)) AS gross_revenue
FROM figures
