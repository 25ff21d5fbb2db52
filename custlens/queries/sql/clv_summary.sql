SELECT
    count(*) AS target_customers,
    coalesce(sum(revenue_at_stake), 0)::DOUBLE AS revenue_at_stake,
    coalesce(sum(historical_value), 0)::DOUBLE AS historical_value,
    round_even(sum(days_since_last_order) * 10 / count(days_since_last_order), 0) / 10
        AS avg_days_since_last_order
FROM {targets}
