SELECT * EXCLUDE (first_order_date, last_order_date, n_orders, tenure_days, total_revenue)
FROM {customer_segments}
