SELECT
    line_id, posted_at, invoice, stock_code, description, quantity, invoice_date,
    price AS unit_price, customer_id, country, amount::DOUBLE AS revenue
FROM {sales lines=delivered_lines}
