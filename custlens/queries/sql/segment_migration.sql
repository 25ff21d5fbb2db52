WITH history AS (
    SELECT *, dense_rank() OVER (ORDER BY as_of_month) AS refresh
    FROM {scored_customers periods=month_end_customers}
), moves AS (
    SELECT
        later.as_of_month,
        coalesce(earlier.segment, 'New') AS from_segment,
        later.segment AS to_segment,
        count(*) AS n_customers,
        sum(later.total_revenue)::DOUBLE AS revenue
    FROM history AS later LEFT JOIN history AS earlier
        ON earlier.customer_id = later.customer_id AND earlier.refresh = later.refresh - 1
    WHERE later.refresh > 1
    GROUP BY ALL
)
SELECT
    *,
    round(n_customers * 1000 / sum(n_customers) OVER (PARTITION BY as_of_month, from_segment)) / 10
        AS from_pct
FROM moves
