SELECT
    sheet,
    count(*) AS n_rows,
    min(invoice_date) AS earliest_date,
    max(invoice_date) AS latest_date,
    n_rows - count(invoice) AS null_invoice,
    n_rows - count(stock_code) AS null_stock_code,
    n_rows - count(description) AS null_description,
    n_rows - count(quantity) AS null_quantity,
    n_rows - count(invoice_date) AS null_invoice_date,
    n_rows - count(*) FILTER (isfinite(price)) AS null_price,
    n_rows - count(customer_id) AS null_customer_id,
    n_rows - count(country) AS null_country
FROM transactions_raw
GROUP BY sheet
