WITH closed AS {{monthly_close}}
SELECT property_id, owner_name, city, month, gross_revenue, net_revenue, margin_pct
FROM closed
WHERE month = (SELECT max(month) FROM closed) AND region = 'Nordeste' AND margin_pct < 0
