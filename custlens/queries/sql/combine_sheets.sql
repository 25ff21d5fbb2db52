SELECT
    sheet,
    coalesce(invoice.txt, invoice.num::VARCHAR) AS invoice,
    coalesce(stock_code.txt, stock_code.num::VARCHAR) AS stock_code,
    coalesce(description.txt, description.num::VARCHAR) AS description,
    quantity,
    invoice_date,
    if(isnan(price), NULL, price) AS price,
    try_cast(customer_id AS BIGINT) AS customer_id,
    coalesce(country.txt, country.num::VARCHAR) AS country,
    till
FROM (
    SELECT 'Year 2023-2024' AS sheet, * FROM sheet_year_one
    UNION ALL BY NAME
    SELECT 'Year 2024-2025' AS sheet, * FROM sheet_year_two
)
