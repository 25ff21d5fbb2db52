-- The raw lines under analysis: by default, the landed table.
SELECT * FROM transactions_raw
