SELECT unnest([
    'property_id', 'owner_name', 'city', 'state', 'region', 'month', 'num_reservations', 'occupied_days',
    'gross_revenue', 'platform_fee_pct', 'extra_cost', 'net_revenue', 'margin_pct', 'avg_rating',
    'complaint_categories', 'summary_ai'
]) AS name
