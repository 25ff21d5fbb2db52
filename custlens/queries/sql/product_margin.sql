SELECT
    stock_code,
    count(*) AS n_lines,
    count(*) FILTER (margin < 0) AS loss_lines,
    sum(amount)::DOUBLE AS revenue,
    coalesce(sum(margin), 0)::DOUBLE AS gross_margin,
    coalesce(sum(amount) FILTER (margin IS NULL), 0)::DOUBLE AS uncosted_revenue,
    sum(margin)::DOUBLE / nullif(sum(amount) FILTER (margin IS NOT NULL), 0) AS margin_rate
FROM {costed_sales}
GROUP BY stock_code
