-- Number the copies within each sheet. A copy overlaps if another sheet has one with its number.
WITH in_sheet AS (
    SELECT *, row_number() OVER (PARTITION BY content, sheet) AS nth
    FROM (
        SELECT
            sheet, month, amount,
            (invoice, stock_code, description, quantity, invoice_date, price, customer_id, country)
                AS content
        FROM {sales}
    )
), judged AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY content) > 1 AS is_surplus,
        row_number() OVER (PARTITION BY content, nth) > 1 AS is_overlap
    FROM in_sheet
)
SELECT
    coalesce(strftime(month, '%Y-%m'), 'undated') AS invoice_month,
    count(*) AS n_lines,
    sum(amount)::DOUBLE AS revenue,
    count(*) FILTER (is_surplus) AS surplus_lines,
    sum(if(is_surplus, amount, 0))::DOUBLE AS surplus_revenue,
    count(*) FILTER (is_overlap) AS overlap_lines,
    sum(if(is_overlap, amount, 0))::DOUBLE AS overlap_revenue
FROM judged
GROUP BY ALL
