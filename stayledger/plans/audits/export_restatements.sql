SELECT property_id, month, count(*) OVER in_order AS exports, file_id AS last_file_id,
       first_value(gross_revenue) OVER in_order AS first_gross, gross_revenue AS last_gross,
       first_value(net_revenue) OVER in_order AS first_net, net_revenue AS last_net
FROM {{sound_close_records}}
WINDOW in_order AS (PARTITION BY property_id, month ORDER BY modified_at, file_id)
QUALIFY lead(file_id) OVER in_order IS NULL
    AND (first_gross IS DISTINCT FROM last_gross OR first_net IS DISTINCT FROM last_net)
