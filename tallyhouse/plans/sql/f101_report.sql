SELECT * FROM f101_all_periods WHERE to_date = DATE '2018-01-31'
