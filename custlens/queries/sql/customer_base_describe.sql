WITH names AS (
    SELECT unnest([
        'customer_id', 'first_order_date', 'last_order_date', 'n_orders', 'n_line_items',
        'total_revenue', 'tenure_days', 'days_since_last_order'
    ]) AS column_name
), numbers AS (
    SELECT COLUMNS(*)::DOUBLE
    FROM (
        SELECT * REPLACE (
            epoch(first_order_date) AS first_order_date, epoch(last_order_date) AS last_order_date
        )
        FROM {customers}
    )
)
SELECT
    column_name,
    count(value) AS n_values,
    avg(value) AS mean_value,
    if(ends_with(column_name, '_date'), NULL, stddev_samp(value)) AS std_value,
    min(value) AS min_value,
    quantile_cont(value, 0.25) AS p25,
    quantile_cont(value, 0.5) AS p50,
    quantile_cont(value, 0.75) AS p75,
    max(value) AS max_value
FROM names LEFT JOIN (UNPIVOT numbers ON COLUMNS(*) INTO NAME column_name VALUE value)
    USING (column_name)
GROUP BY column_name
