SELECT
    scenario,
    segment,
    count(*) AS n_customers,
    count(*) FILTER (is_slipping_high_value) AS target_customers,
    coalesce(sum(projected_12m_value), 0)::DOUBLE AS projected_12m_value,
    coalesce(sum(revenue_at_stake), 0)::DOUBLE AS revenue_at_stake
FROM {valued_customers curves=assumed_curves}
GROUP BY ALL
