SELECT property_id, month, avg_rating, complaint_categories FROM {{current_feedbacks}}
