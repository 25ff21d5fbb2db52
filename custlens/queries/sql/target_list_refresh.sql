SELECT
    customer_id,
    CASE
        WHEN landed.is_slipping_high_value IS NOT true THEN 'entered'
        WHEN fresh.is_slipping_high_value THEN 'stayed'
        WHEN fresh.last_order_date > landed.last_order_date THEN 'reactivated'
        ELSE 'dropped'
    END AS list_status,
    landed.segment AS old_segment,
    fresh.segment AS new_segment,
    landed.revenue_at_stake AS old_revenue_at_stake,
    fresh.revenue_at_stake AS new_revenue_at_stake,
    fresh.last_order_date
FROM {customer_clv lines=current_lines} AS fresh
LEFT JOIN {customer_clv} AS landed USING (customer_id)
WHERE fresh.is_slipping_high_value OR landed.is_slipping_high_value
