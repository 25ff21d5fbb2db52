SELECT
    * EXCLUDE (is_cancelled, is_non_product, is_missing_customer, is_non_positive)
    REPLACE (if(removal_reason = 'kept', 'missing_value', removal_reason) AS removal_reason)
FROM {reasons}
WHERE (is_cancelled OR is_non_product OR is_missing_customer OR is_non_positive) IS NOT false
