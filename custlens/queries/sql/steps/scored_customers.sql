-- Customers with their quintiles and the first segment whose score box holds them.
WITH boxes(precedence, segment, r_low, r_high, f_low, f_high, m_low) AS (
    VALUES
        (1, 'Champions', 4, 5, 4, 5, 4),
        (2, 'Loyal', 3, 5, 4, 5, 1),
        (3, 'Promising', 4, 5, 1, 2, 1),
        (4, 'Can''t Lose', 1, 2, 4, 5, 4),
        (5, 'At Risk', 1, 2, 3, 5, 1),
        (6, 'Hibernating', 1, 2, 1, 2, 1),
        (7, 'Need Attention', 3, 3, 1, 5, 1),
        (8, 'Potential Loyalist', 1, 5, 1, 5, 1)
), scored AS (
    SELECT
        *,
        ntile(5) OVER (period ORDER BY -days_since_last_order NULLS LAST, customer_id) AS r_score,
        ntile(5) OVER (period ORDER BY n_orders, customer_id) AS f_score,
        ntile(5) OVER (period ORDER BY total_revenue, customer_id) AS m_score
    FROM {periods}
    WINDOW period AS (PARTITION BY as_of_month)
)
SELECT
    scored.*, n_orders AS frequency, total_revenue::DOUBLE AS monetary,
    r_score + f_score + m_score AS rfm_total, segment
FROM scored JOIN boxes
    ON r_score BETWEEN r_low AND r_high AND f_score BETWEEN f_low AND f_high AND m_score >= m_low
QUALIFY precedence = min(precedence) OVER (PARTITION BY as_of_month, customer_id)
