-- The clean lines with their margin at the unit cost valid when they were sold, if there is one.
SELECT
    sold.*,
    if(invoice_date IS NULL, NULL, amount - quantity::DECIMAL(19, 0) * unit_cost) AS margin
FROM {sales} AS sold
ASOF LEFT JOIN (
    SELECT stock_code, valid_from, max(unit_cost)::VARCHAR::DECIMAL(18, 4) AS unit_cost
    FROM product_costs
    WHERE isfinite(unit_cost) AND unit_cost >= 0
    GROUP BY ALL
) AS costs ON costs.stock_code = sold.stock_code AND invoice_date >= valid_from
