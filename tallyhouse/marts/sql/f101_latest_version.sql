SELECT * EXCLUDE (counted) FROM trial_balances WHERE counted = 'latest' AND to_date = DATE '2018-01-31'
