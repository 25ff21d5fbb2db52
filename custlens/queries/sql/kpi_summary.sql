SELECT *
FROM {clv_summary}
POSITIONAL JOIN {clean_kpis}
POSITIONAL JOIN (
    SELECT revenue_share_pct AS top_10_revenue_share
    FROM {revenue_concentration_summary}
    WHERE top_pct_of_customers = 10
)
