SELECT *, date_diff('month', cohort_month, activity_month) AS months_since_acquisition
FROM {monthly_activity} JOIN {customer_cohorts} USING (customer_id)
