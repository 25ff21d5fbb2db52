SELECT
    posted_at::DATE AS posted_date,
    removal_reason,
    count(*) AS n_rows,
    round(n_rows * 10000 / sum(n_rows) OVER (PARTITION BY posted_date)) / 100 AS pct_of_day,
    count(*) FILTER (invoice_date < date_trunc('month', posted_at)) AS late_rows
FROM {reasons lines=delivered_lines}
GROUP BY posted_date, removal_reason
