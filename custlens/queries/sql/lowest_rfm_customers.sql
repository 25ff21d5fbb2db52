SELECT row_number() OVER (ORDER BY rfm_total, customer_id) AS list_position, *
FROM {rfm_scores}
QUALIFY list_position <= 3
