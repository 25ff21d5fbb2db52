SELECT
    customer_id,
    segment,
    revenue_at_stake,
    min(invoice_date) AS reactivated_at,
    min(invoice_date::DATE - last_order_date::DATE) AS days_silent,
    count(DISTINCT invoice) AS new_orders,
    sum(amount)::DOUBLE AS new_revenue
FROM {targeting_list} JOIN {sales lines=delivered_lines} USING (customer_id)
WHERE invoice_date > (SELECT snapshot FROM {valuation_terms})
GROUP BY ALL
