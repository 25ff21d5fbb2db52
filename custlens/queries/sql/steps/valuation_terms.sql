-- As of when, and for how many months ahead, customers are valued.
SELECT max(invoice_date) AS snapshot, 12 AS horizon FROM {sales}
