SELECT
    coalesce(strftime(month, '%Y-%m'), 'undated') AS invoice_month,
    count(*) AS n_lines,
    count(line_id) AS feed_lines,
    count(DISTINCT invoice) AS n_invoices,
    sum(amount)::DOUBLE AS revenue
FROM {sales lines=current_lines}
GROUP BY ALL
