-- The feed, with each line once.
SELECT * FROM transactions_feed
QUALIFY row_number() OVER (PARTITION BY line_id) = 1
