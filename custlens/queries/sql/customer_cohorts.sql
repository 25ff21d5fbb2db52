SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
FROM (SELECT customer_id, min(month) AS cohort_month FROM {sales} GROUP BY ALL)
