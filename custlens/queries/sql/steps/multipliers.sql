-- For each curve, every age on it and every horizon up to a year: the expected active months.
WITH curve AS (SELECT * FROM {curves}), months AS (
    SELECT scenario, last_month, unnest(generate_series(0, last_month + 12)) AS month
    FROM (SELECT scenario, max(months_since_acquisition) AS last_month FROM curve GROUP BY ALL)
), filled AS (
    SELECT months.*, survival
    FROM months ASOF JOIN curve
        ON months.scenario = curve.scenario AND month >= months_since_acquisition
)
SELECT
    now.scenario, now.last_month, now.month AS age_months,
    later.month - now.month AS horizon_months,
    sum(if(later.month = now.month, 0, least(1, later.survival / greatest(now.survival, 1e-9))))
        OVER (PARTITION BY now.scenario, now.month ORDER BY later.month) AS multiplier
FROM filled AS now JOIN filled AS later
    ON now.scenario = later.scenario AND later.month BETWEEN now.month AND now.month + 12
WHERE now.month <= now.last_month
