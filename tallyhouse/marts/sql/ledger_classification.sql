SELECT * EXCLUDE (from_date, to_date) FROM placed_versions WHERE to_date = DATE '2018-01-31'
