SELECT record_id, file_name, csv_text, reject_reason
FROM {csv_fields}
WHERE reject_reason IS NOT NULL
