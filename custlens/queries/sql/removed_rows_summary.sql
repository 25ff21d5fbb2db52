SELECT *, round(n_rows * 10000 / sum(n_rows) OVER ()) / 100 AS pct_of_total
FROM (SELECT removal_reason, count(*) AS n_rows FROM {reasons} GROUP BY ALL)
