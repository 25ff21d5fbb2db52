-- Each campaign member's first enrolment, and what happened in the 90 days from it.
WITH enrolled AS (
    SELECT *, enrolled_at + INTERVAL 90 DAY AS closes
    FROM campaign_members
    QUALIFY 1 = rank() OVER (PARTITION BY campaign, customer_id ORDER BY enrolled_at, enrolment_id)
)
SELECT
    enrolment_id, campaign, coalesce(arm, 'unknown') AS arm,
    if(isfinite(contact_cost), contact_cost, 0) + if(isfinite(incentive_cost), incentive_cost, 0)
        AS cost,
    if(unsubscribed_at >= enrolled_at AND unsubscribed_at < closes, 1, 0) AS unsubscribed,
    if(complained_at >= enrolled_at AND complained_at < closes, 1, 0) AS complained,
    sign(count(amount)) AS bought,
    coalesce(sum(amount), 0) AS revenue
FROM enrolled LEFT JOIN {sales lines=current_lines} AS sold
    ON sold.customer_id = enrolled.customer_id
    AND invoice_date >= enrolled_at AND invoice_date < closes
GROUP BY ALL
