SELECT
    customer_id, first_order_date, last_order_date, n_orders, tenure_days,
    monetary AS total_revenue, days_since_last_order, frequency, monetary,
    r_score, f_score, m_score, rfm_total, segment, age_months, observed_months,
    historical_value::DOUBLE AS historical_value,
    monthly_value,
    retention_multiplier_12m,
    projected_12m_value::DOUBLE AS projected_12m_value,
    transparent_clv_12m::DOUBLE AS transparent_clv_12m,
    is_slipping_high_value,
    revenue_at_stake::DOUBLE AS revenue_at_stake
FROM {valued_customers}
