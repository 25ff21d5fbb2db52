-- Every flagged line with its exact signed amount, where it has one.
SELECT
    *,
    quantity::DECIMAL(19, 0) * if(isfinite(price), price, NULL)::VARCHAR::DECIMAL(18, 4) AS amount
FROM {flags}
