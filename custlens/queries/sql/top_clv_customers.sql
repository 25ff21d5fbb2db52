SELECT
    row_number() OVER (
        ORDER BY revenue_at_stake DESC NULLS LAST, historical_value DESC, customer_id
    ) AS list_position,
    customer_id, segment, historical_value, retention_multiplier_12m, projected_12m_value,
    transparent_clv_12m, is_slipping_high_value, revenue_at_stake
FROM {customer_clv}
QUALIFY list_position <= 5
