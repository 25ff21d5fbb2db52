WITH margins AS (
    SELECT
        customer_id,
        coalesce(sum(margin), 0)::DOUBLE AS gross_margin,
        coalesce(sum(amount) FILTER (margin IS NULL), 0)::DOUBLE AS uncosted_revenue,
        sum(margin)::DOUBLE / nullif(sum(amount) FILTER (margin IS NOT NULL), 0) AS margin_rate
    FROM {costed_sales}
    GROUP BY customer_id
)
SELECT
    customer_id, segment, total_revenue, revenue_at_stake, gross_margin, uncosted_revenue,
    margin_rate, revenue_at_stake * margin_rate AS margin_at_stake
FROM {customer_clv} JOIN margins USING (customer_id)
