SELECT
    row_number() OVER (ORDER BY revenue_rank, customer_id) AS list_position,
    cumulative_customer_pct,
    cumulative_revenue_pct
FROM {revenue_concentration}
