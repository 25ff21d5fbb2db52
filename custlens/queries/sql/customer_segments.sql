SELECT
    customer_id, first_order_date, last_order_date, n_orders, tenure_days,
    monetary AS total_revenue, days_since_last_order, frequency, monetary,
    r_score, f_score, m_score, rfm_total, segment
FROM {scored_customers}
