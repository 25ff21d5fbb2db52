WITH arms AS (
    SELECT
        campaign, arm, count(*) AS size, avg(bought) AS rate, avg(revenue) AS mean,
        var_samp(revenue) / count(*) AS noise, sum(cost) AS cost
    FROM {members}
    GROUP BY ALL
)
SELECT
    campaign,
    treated.size AS n_treatment,
    held.size AS n_holdout,
    treated.rate - held.rate AS repeat_rate_lift,
    treated.mean - held.mean AS revenue_lift,
    sqrt(treated.noise + held.noise) AS revenue_lift_se,
    revenue_lift * treated.size AS incremental_revenue,
    incremental_revenue - treated.cost AS net_incremental_revenue
FROM arms AS treated JOIN arms AS held USING (campaign)
WHERE treated.arm = 'treatment' AND held.arm = 'holdout'
