SELECT *
FROM {customer_overview}
POSITIONAL JOIN (
    SELECT
        max(revenue_share_pct) FILTER (top_pct_of_customers = 5) AS top_5_share,
        max(revenue_share_pct) FILTER (top_pct_of_customers = 10) AS top_10_share,
        max(revenue_share_pct) FILTER (top_pct_of_customers = 20) AS top_20_share
    FROM {revenue_concentration_summary}
)
POSITIONAL JOIN {month1_retention}
