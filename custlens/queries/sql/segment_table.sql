SELECT * REPLACE (
    format('£{:,.0f}', revenue) AS revenue,
    format('£{:,.0f}', avg_customer_revenue) AS avg_customer_revenue,
    format('{:.1f}%', customer_pct) AS customer_pct,
    format('{:.1f}%', revenue_pct) AS revenue_pct
)
FROM {rfm_segment_summary}
