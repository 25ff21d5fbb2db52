SELECT fresh.*, landed.retention_pct AS previous_retention_pct
FROM {cohort_retention lines=current_lines} AS fresh
LEFT JOIN {cohort_retention} AS landed USING (cohort_month, months_since_acquisition)
