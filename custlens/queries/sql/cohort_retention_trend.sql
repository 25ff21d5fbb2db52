WITH cells AS (
    SELECT *, date_diff('month', min(cohort_month) OVER (), cohort_month) AS x
    FROM {mature_cohorts}
), fitted AS (
    SELECT
        months_since_acquisition,
        count(*) AS n_cohorts,
        avg(retention_pct) AS mean_retention_pct,
        covar_pop(retention_pct, x) / nullif(var_pop(x), 0) AS slope,
        mean_retention_pct - slope * avg(x) AS intercept
    FROM cells
    WHERE months_since_acquisition > 0
    GROUP BY months_since_acquisition
)
SELECT * REPLACE (
    if(abs(slope) < 1e-9, 0, slope) AS slope, if(abs(intercept) < 1e-9, 0, intercept) AS intercept
)
FROM fitted
