SELECT *, round(active_customers * 10000 / cohort_size) / 100 AS retention_pct
FROM (
    SELECT cohort_month, months_since_acquisition, cohort_size, count(*) AS active_customers
    FROM {cohort_activity}
    GROUP BY ALL
)
