SELECT
    as_of_month, customer_id, days_since_last_order, frequency, monetary,
    r_score, f_score, m_score, rfm_total, segment
FROM {scored_customers periods=month_end_customers}
