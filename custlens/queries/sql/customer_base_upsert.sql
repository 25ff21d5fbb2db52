SELECT
    fresh.*,
    CASE
        WHEN landed.customer_id IS NULL THEN 'inserted'
        WHEN fresh.n_line_items > landed.n_line_items THEN 'updated'
        ELSE 'no_new_lines'
    END AS change_kind
FROM {customer_base lines=current_lines} AS fresh
LEFT JOIN {customer_base} AS landed USING (customer_id)
