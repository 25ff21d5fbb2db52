SELECT count(DISTINCT customer_id) AS n_customers, round(sum(amount), 2)::DOUBLE AS total_revenue
FROM {sales}
