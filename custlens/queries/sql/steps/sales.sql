-- The clean lines, with their exact amount and their month.
SELECT *, date_trunc('month', invoice_date)::DATE AS month
FROM {priced_lines}
WHERE NOT (is_cancelled OR is_non_product OR is_missing_customer OR is_non_positive)
