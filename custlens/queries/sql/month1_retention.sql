SELECT avg(m1) AS month1_retention FROM {mature_cohort_matrix}
