SELECT cohort_month, months_since_acquisition, retention_pct, cohort_size
FROM {cohort_retention}
WHERE months_since_acquisition <= 12
QUALIFY cohort_month + INTERVAL 12 MONTH <= max(cohort_month) OVER ()
