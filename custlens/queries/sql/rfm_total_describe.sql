SELECT
    count(*) AS n_values,
    avg(total) AS mean_value,
    stddev_samp(total) AS std_value,
    min(total) AS min_value,
    quantile_cont(total, 0.25) AS p25,
    quantile_cont(total, 0.5) AS p50,
    quantile_cont(total, 0.75) AS p75,
    max(total) AS max_value
FROM (SELECT rfm_total::DOUBLE AS total FROM {rfm_scores})
