WITH observed AS (
    SELECT months_since_acquisition, avg(retention_pct) / 100 AS survival
    FROM {cohort_retention}
    GROUP BY ALL
)
SELECT * FROM observed
UNION ALL
SELECT 0, 1 WHERE NOT EXISTS (SELECT * FROM observed)
