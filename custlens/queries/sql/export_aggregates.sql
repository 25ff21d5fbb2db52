SELECT
    'segment_summary' AS export_name,
    'segment,n_customers,revenue_gbp,avg_customer_revenue_gbp,avg_days_since_last_order,'
        || 'avg_orders,customer_pct,revenue_pct' AS header_line,
    count(*) AS n_rows,
    coalesce(sum(revenue::DECIMAL(38, 2)), 0)::DOUBLE AS control_total
FROM {rfm_segment_summary}
UNION ALL
SELECT
    'cohort_retention',
    'cohort_month,months_since_acquisition,cohort_size,active_customers,retention_pct',
    count(*),
    coalesce(sum(retention_pct::DECIMAL(38, 2)), 0)::DOUBLE
FROM {cohort_retention}
UNION ALL
SELECT
    'revenue_concentration',
    'cumulative_customer_pct,cumulative_revenue_pct',
    count(*),
    coalesce(sum(cumulative_revenue_pct::DECIMAL(38, 2)), 0)::DOUBLE
FROM {revenue_concentration}
UNION ALL
SELECT
    'revenue_at_risk_by_segment',
    'segment,target_customers,historical_value_gbp,projected_12m_value_gbp,revenue_at_stake_gbp,'
        || 'avg_days_since_last_order',
    count(*),
    coalesce(sum(historical_value::DECIMAL(38, 2)), 0)::DOUBLE
FROM {revenue_at_risk_by_segment}
UNION ALL
SELECT
    'kpi_summary',
    'target_customers,revenue_at_stake,historical_value,avg_days_since_last_order,n_customers,'
        || 'total_revenue,top_10_revenue_share',
    count(*),
    coalesce(sum(total_revenue), 0)
FROM {clean_kpis}
