SELECT
    records.file_name,
    count(*) AS n_records,
    count(*) - count(judged.record_id) AS n_headers,
    count(reject_reason) AS n_rejected,
    count(judged.record_id) - count(reject_reason) - count(amount) AS n_removed,
    count(amount) AS n_clean,
    coalesce(sum(amount), 0)::DOUBLE AS revenue
FROM transactions_csv AS records
LEFT JOIN {csv_fields} AS judged USING (record_id)
LEFT JOIN {sales lines=read_csv_lines} USING (record_id)
GROUP BY ALL
