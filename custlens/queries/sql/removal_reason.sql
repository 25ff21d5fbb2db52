SELECT * EXCLUDE (is_cancelled, is_non_product, is_missing_customer, is_non_positive)
FROM {reasons}
