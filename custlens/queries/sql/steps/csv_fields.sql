-- Every CSV record but the headers, with its eight fields as text and its first fault.
WITH matched AS (
    SELECT
        *,
        regexp_full_match(csv_text || ',', repeat('("(?:[^"]|"")*"|[^,"\r\n]*),', 8)) AS has_shape,
        list_transform(
            regexp_extract_all(csv_text || ',', '("(?:[^"]|"")*"|[^,"\r\n]*),', 1),
            lambda field: nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
        ) AS fields
    FROM transactions_csv
    WHERE csv_text IS DISTINCT FROM
        'Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country'
)
SELECT
    *,
    CASE
        WHEN coalesce(csv_text, '') = '' THEN 'empty'
        WHEN NOT has_shape THEN 'bad_structure'
        WHEN NOT regexp_full_match(fields[4], '-?[0-9]{1,18}') THEN 'bad_quantity'
        WHEN fields[5] IS DISTINCT FROM
            strftime(try_strptime(fields[5], '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S')
            OR starts_with(fields[5], '0000') THEN 'bad_date'
        WHEN NOT regexp_full_match(fields[6], '-?[0-9]+(\.[0-9]+)?') THEN 'bad_price'
        WHEN NOT regexp_full_match(fields[7], '[0-9]{1,18}(\.0)?') THEN 'bad_customer_id'
    END AS reject_reason
FROM matched
