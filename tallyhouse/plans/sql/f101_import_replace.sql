SELECT * EXCLUDE (file_id)
FROM edited_report_rows
QUALIFY file_id = max(file_id) OVER (PARTITION BY from_date, to_date)
