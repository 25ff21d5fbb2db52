SELECT
    customer_id,
    historical_value::DOUBLE AS historical_value,
    revenue_at_stake::DOUBLE AS revenue_at_stake,
    count(amount) AS cancelled_lines,
    coalesce(sum(abs(amount)), 0)::DOUBLE AS cancelled_value,
    (historical_value - coalesce(sum(abs(amount)), 0))::DOUBLE AS net_value
FROM {targets} AS listed
LEFT JOIN (SELECT * FROM {priced_lines} WHERE is_cancelled AND NOT is_non_product AND price > 0)
    USING (customer_id)
GROUP BY customer_id, listed.historical_value, listed.revenue_at_stake
