-- The customer base, with exact revenue.
SELECT
    *,
    last_order_date::DATE - first_order_date::DATE AS tenure_days,
    max(last_order_date::DATE) OVER () - last_order_date::DATE AS days_since_last_order
FROM (
    SELECT
        customer_id,
        min(opened) AS first_order_date,
        max(closed) AS last_order_date,
        count(*) AS n_orders,
        sum(size)::BIGINT AS n_line_items,
        sum(amount) AS total_revenue
    FROM (
        SELECT
            customer_id, invoice, min(invoice_date) AS opened, max(invoice_date) AS closed,
            count(*) AS size, sum(amount) AS amount
        FROM {sales}
        GROUP BY ALL
    )
    GROUP BY ALL
)
