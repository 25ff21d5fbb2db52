SELECT age_months, horizon_months, multiplier FROM {multipliers}
