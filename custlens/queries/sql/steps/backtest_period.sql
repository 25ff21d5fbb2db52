-- The twelve full months before the month of the latest landed sale.
SELECT max(month) - INTERVAL 12 MONTH AS opens, max(month) AS closes
FROM {sales lines=lines}
