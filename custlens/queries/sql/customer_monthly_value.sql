SELECT customer_id, age_months, observed_months, historical_value, monthly_value
FROM {customer_clv}
