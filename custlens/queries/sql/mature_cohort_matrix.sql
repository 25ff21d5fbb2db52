PIVOT (
    SELECT
        strftime(cohort_month, '%Y-%m') AS cohort, cohort_size,
        'm' || months_since_acquisition AS heading, retention_pct
    FROM {mature_cohorts}
)
ON heading IN ('m0', 'm1', 'm2', 'm3', 'm4', 'm5', 'm6', 'm7', 'm8', 'm9', 'm10', 'm11', 'm12')
USING max(retention_pct)
GROUP BY cohort, cohort_size
