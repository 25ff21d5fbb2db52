WITH cells AS (SELECT * FROM {cohort_retention}), grid AS (
    SELECT
        cohort_month,
        unnest((SELECT list(DISTINCT months_since_acquisition) FROM cells))
            AS months_since_acquisition
    FROM (SELECT DISTINCT cohort_month FROM cells)
)
SELECT
    strftime(cohort_month, '%Y-%m') AS cohort,
    list(months_since_acquisition ORDER BY months_since_acquisition) AS offsets,
    list(retention_pct ORDER BY months_since_acquisition) AS retention_pcts
FROM grid LEFT JOIN cells USING (cohort_month, months_since_acquisition)
GROUP BY ALL
