WITH units AS (SELECT *, (total_revenue * 10000)::HUGEINT AS units FROM {customers})
SELECT
    customer_id,
    total_revenue::DOUBLE AS total_revenue,
    rank() OVER (ORDER BY units DESC) AS revenue_rank,
    round(revenue_rank * 1000000 / count(*) OVER ()) / 10000 AS cumulative_customer_pct,
    round(
        sum(units) OVER (ORDER BY units DESC, customer_id) * 10000 / nullif(sum(units) OVER (), 0)
    ) / 100 AS cumulative_revenue_pct
FROM units
