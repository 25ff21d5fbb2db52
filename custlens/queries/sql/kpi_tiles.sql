SELECT
    unnest(['Customers', 'Clean Revenue', 'Top 10% Revenue Share', 'Revenue at Stake']) AS label,
    unnest([
        format('{:,}', n_customers),
        format('£{:,.0f}', total_revenue),
        format('{:.1f}%', top_10_revenue_share),
        format('£{:,.0f}', revenue_at_stake)
    ]) AS value
FROM {kpi_summary}
