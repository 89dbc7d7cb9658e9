SELECT * EXCLUDE (counted) FROM trial_balances WHERE counted = 'all'
