SELECT
    segment,
    size AS n_customers,
    round(amount, 2)::DOUBLE AS revenue,
    round(amount * 100 / size) / 100 AS avg_customer_revenue,
    round(days * 10 / dated) / 10 AS avg_days_since_last_order,
    round(orders * 10 / size) / 10 AS avg_orders,
    round(size * 1000 / sum(size) OVER ()) / 10 AS customer_pct,
    round(amount * 10000000 / nullif(sum(amount * 10000) OVER (), 0)) / 10 AS revenue_pct
FROM (
    SELECT
        segment, count(*) AS size, sum(total_revenue) AS amount, sum(n_orders) AS orders,
        sum(days_since_last_order) AS days, count(days_since_last_order) AS dated
    FROM {scored_customers}
    GROUP BY ALL
)
