SELECT
    count(*) AS raw_rows,
    count(*) FILTER (removal_reason = 'kept') AS kept_rows,
    raw_rows - kept_rows AS removed_rows,
    round_even(kept_rows * 1000 / nullif(raw_rows, 0), 0) / 10 AS kept_pct,
    round_even(removed_rows * 1000 / nullif(raw_rows, 0), 0) / 10 AS removed_pct
FROM {reasons}
