WITH points AS (
    SELECT
        *,
        avg(z_recency) OVER peers AS centre_recency,
        avg(z_frequency) OVER peers AS centre_frequency,
        avg(z_monetary) OVER peers AS centre_monetary
    FROM {scaled_rfm} JOIN {rfm_segments} USING (customer_id)
    WINDOW peers AS (PARTITION BY segment)
)
SELECT *, sum(inertia) OVER () AS total_inertia
FROM (
    SELECT
        segment, count(*) AS n_customers, centre_recency, centre_frequency, centre_monetary,
        sum(
            (z_recency - centre_recency) ^ 2 + (z_frequency - centre_frequency) ^ 2
            + (z_monetary - centre_monetary) ^ 2
        ) AS inertia
    FROM points
    GROUP BY ALL
)
