-- Every line with the four cleaning flags. The listed codes are fees, adjustments and tests.
SELECT
    *,
    starts_with(invoice, 'C') AS is_cancelled,
    starts_with(stock_code, 'gift_') OR ends_with(stock_code, 'FEE') OR stock_code IN (
        'ADJUST', 'ADJUST2', 'B', 'BANK CHARGES', 'C2', 'C3', 'CRUK', 'D', 'DOT', 'GIFT', 'M', 'm',
        'PADS', 'POST', 'S', 'TEST001', 'TEST002'
    ) AS is_non_product,
    customer_id IS NULL AS is_missing_customer,
    quantity <= 0 OR if(isfinite(price), price <= 0, NULL) AS is_non_positive
FROM {lines}
