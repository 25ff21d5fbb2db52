-- Every customer valued under every curve, with exact money.
WITH terms AS (SELECT * FROM {valuation_terms}), observed AS (
    SELECT
        * EXCLUDE (as_of_month),
        CASE WHEN first_order_date IS NOT NULL THEN
            greatest(0, date_diff('month', first_order_date, (SELECT snapshot FROM terms)))
        END AS age_months,
        1 + tenure_days / 30.4375::DOUBLE AS observed_months,
        round_even((total_revenue * 100)::DOUBLE, 0)::DECIMAL(30, 0) * 0.01 AS historical_value,
        historical_value::DOUBLE / observed_months AS monthly_value
    FROM {scored_customers}
)
SELECT
    scenario,
    observed.*,
    if(observed.age_months IS NULL, NULL, multiplier) AS retention_multiplier_12m,
    round_even(round(monthly_value * multiplier * 1e8) / 1e6, 0)::DECIMAL(30, 0) * 0.01
        AS projected_12m_value,
    historical_value + projected_12m_value AS transparent_clv_12m,
    segment IN ('Can''t Lose', 'At Risk') AND m_score >= 4 AS is_slipping_high_value,
    if(is_slipping_high_value, projected_12m_value, 0) AS revenue_at_stake
FROM observed JOIN {multipliers} AS by_age
    ON by_age.age_months = least(coalesce(observed.age_months, 0), last_month)
WHERE horizon_months = (SELECT horizon FROM terms)
