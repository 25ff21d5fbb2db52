SELECT
    list_position, customer_id, segment, last_order_date, days_since_last_order, n_orders,
    historical_value::DOUBLE AS historical_value,
    projected_12m_value::DOUBLE AS projected_12m_value,
    transparent_clv_12m::DOUBLE AS transparent_clv_12m,
    revenue_at_stake::DOUBLE AS revenue_at_stake
FROM {targets}
