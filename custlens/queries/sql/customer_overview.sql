SELECT
    count(*) AS n_customers,
    sum(total_revenue)::DOUBLE AS total_revenue,
    median(total_revenue::DOUBLE) AS median_revenue,
    median(n_orders::DOUBLE) AS median_orders
FROM {customers}
