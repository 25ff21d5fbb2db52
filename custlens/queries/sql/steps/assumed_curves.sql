-- A survival curve for each planning scenario.
WITH given AS (
    SELECT
        scenario, months_since_acquisition,
        least(1, greatest(0, avg(assumed_pct) / 100)) AS survival
    FROM retention_assumptions
    WHERE months_since_acquisition >= 0 AND isfinite(assumed_pct)
    GROUP BY ALL
)
SELECT * FROM given
UNION ALL
SELECT DISTINCT scenario, 0, 1 FROM retention_assumptions
WHERE scenario NOT IN (SELECT scenario FROM given WHERE months_since_acquisition = 0)
