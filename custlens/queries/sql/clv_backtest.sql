WITH actual AS (
    SELECT customer_id, sum(amount) AS spent
    FROM {sales} JOIN {backtest_period} ON invoice_date >= opens AND invoice_date < closes
    GROUP BY ALL
)
SELECT
    segment,
    is_slipping_high_value,
    count(*) AS n_customers,
    count(spent) AS n_buyers,
    sum(projected_12m_value)::DOUBLE AS projected_value,
    coalesce(sum(spent), 0)::DOUBLE AS actual_value,
    avg(abs(projected_12m_value - coalesce(spent, 0))) AS mean_absolute_error
FROM {valued_customers lines=lines_before_backtest} LEFT JOIN actual USING (customer_id)
GROUP BY ALL
