-- The customer base at the end of every month that has sales.
WITH dated AS (SELECT * FROM {sales} WHERE month IS NOT NULL)
SELECT
    *,
    max(last_day) OVER (PARTITION BY as_of_month) - last_day AS days_since_last_order
FROM (
    SELECT
        as_of_month, customer_id, max(invoice_date)::DATE AS last_day,
        count(DISTINCT invoice) AS n_orders, sum(amount) AS total_revenue
    FROM (SELECT DISTINCT month AS as_of_month FROM dated) JOIN dated ON month <= as_of_month
    GROUP BY ALL
)
