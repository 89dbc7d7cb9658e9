SELECT * EXCLUDE (file_id) FROM edited_report_rows
