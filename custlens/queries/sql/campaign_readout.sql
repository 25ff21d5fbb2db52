SELECT
    campaign,
    arm,
    count(*) AS n_members,
    sum(bought)::BIGINT AS n_buyers,
    avg(bought) AS repeat_rate,
    avg(revenue) AS revenue_per_member,
    avg(cost) AS cost_per_member,
    avg(unsubscribed) AS unsubscribe_rate,
    avg(complained) AS complaint_rate
FROM {members}
GROUP BY ALL
