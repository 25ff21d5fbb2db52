SELECT curve.*, multiplier AS retention_multiplier_12m
FROM {assumed_curves} AS curve JOIN {multipliers curves=assumed_curves} AS by_age
    ON curve.scenario = by_age.scenario AND months_since_acquisition = age_months
WHERE horizon_months = 12
