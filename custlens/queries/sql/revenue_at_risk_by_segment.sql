SELECT
    segment,
    count(*) AS target_customers,
    sum(historical_value)::DOUBLE AS historical_value,
    coalesce(sum(projected_12m_value), 0)::DOUBLE AS projected_12m_value,
    coalesce(sum(revenue_at_stake), 0)::DOUBLE AS revenue_at_stake,
    round_even(sum(days_since_last_order) * 100 / count(days_since_last_order), 0) / 100
        AS avg_days_since_last_order
FROM {targets}
GROUP BY ALL
