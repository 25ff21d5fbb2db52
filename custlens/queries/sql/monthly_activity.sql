SELECT DISTINCT customer_id, month AS activity_month FROM {sales} WHERE month IS NOT NULL
