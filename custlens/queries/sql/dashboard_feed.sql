SELECT 'segment_revenue' AS panel, segment AS label, NULL::DOUBLE AS x, revenue AS y
FROM {rfm_segment_summary}
UNION ALL
SELECT 'pareto', NULL, cumulative_customer_pct, cumulative_revenue_pct
FROM {revenue_concentration}
UNION ALL
SELECT 'cohort_heatmap', strftime(cohort_month, '%Y-%m'), months_since_acquisition, retention_pct
FROM {cohort_retention}
UNION ALL
SELECT 'revenue_at_stake', segment, NULL, revenue_at_stake
FROM {revenue_at_risk_by_segment}
