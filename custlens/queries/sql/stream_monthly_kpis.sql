SELECT
    month AS invoice_month,
    count(*) AS n_lines,
    count(DISTINCT invoice) AS n_invoices,
    count(DISTINCT customer_id) AS n_customers,
    round(sum(amount), 2)::DOUBLE AS revenue
FROM {sales lines=delivered_lines}
WHERE month IS NOT NULL
GROUP BY ALL
