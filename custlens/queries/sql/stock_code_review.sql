WITH irregular AS (
    SELECT * FROM {priced_lines} WHERE NOT regexp_full_match(stock_code, '[0-9]{5}[A-Za-z]?')
), favourite AS (
    SELECT stock_code, description AS top_description
    FROM irregular
    WHERE description IS NOT NULL
    GROUP BY stock_code, description
    QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY count(*) DESC, description) = 1
)
SELECT
    stock_code, is_non_product, count(*) AS n_lines, count(DISTINCT customer_id) AS n_customers,
    coalesce(sum(amount), 0)::DOUBLE AS net_amount, top_description
FROM irregular LEFT JOIN favourite USING (stock_code)
GROUP BY ALL
