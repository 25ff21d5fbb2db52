SELECT
    record_id,
    fields[1] AS invoice,
    fields[2] AS stock_code,
    fields[3] AS description,
    try_cast(fields[4] AS BIGINT) AS quantity,
    try_cast(fields[5] AS TIMESTAMP) AS invoice_date,
    try_cast(fields[6] AS DOUBLE) AS price,
    try_cast(replace(fields[7], '.0', '') AS BIGINT) AS customer_id,
    fields[8] AS country
FROM {csv_fields}
WHERE reject_reason IS NULL
