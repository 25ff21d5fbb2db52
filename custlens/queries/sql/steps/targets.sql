-- The flagged customers with their place on the list.
SELECT
    row_number() OVER (
        ORDER BY revenue_at_stake DESC NULLS LAST, historical_value DESC, customer_id
    ) AS list_position,
    *
FROM {valued_customers}
WHERE is_slipping_high_value
