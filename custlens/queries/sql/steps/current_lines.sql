-- The landed lines and the feed together. Only feed lines have a line_id.
SELECT * FROM transactions_raw
UNION ALL BY NAME
SELECT * FROM {delivered_lines}
