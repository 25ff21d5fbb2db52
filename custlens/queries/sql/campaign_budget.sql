SELECT
    list_position, customer_id, segment,
    revenue_at_stake::DOUBLE AS revenue_at_stake,
    cap::DOUBLE AS spend_cap,
    (sum(cap) OVER (ORDER BY list_position))::DOUBLE AS cumulative_budget,
    (sum(cap) OVER ())::DOUBLE AS budget_ceiling
FROM (SELECT *, coalesce(revenue_at_stake, 0) * 0.1 AS cap FROM {targets})
