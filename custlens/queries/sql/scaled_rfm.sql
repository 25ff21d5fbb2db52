SELECT
    customer_id,
    coalesce((r - avg(r) OVER ()) / nullif(stddev_pop(r) OVER (), 0), 0) AS z_recency,
    coalesce((f - avg(f) OVER ()) / nullif(stddev_pop(f) OVER (), 0), 0) AS z_frequency,
    coalesce((m - avg(m) OVER ()) / nullif(stddev_pop(m) OVER (), 0), 0) AS z_monetary
FROM (
    SELECT customer_id, days_since_last_order AS r, n_orders AS f, total_revenue AS m
    FROM {customer_base}
    WHERE r IS NOT NULL
)
