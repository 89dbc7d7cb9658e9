SELECT * FROM daily_balances WHERE on_date BETWEEN DATE '2018-01-01' AND DATE '2018-01-31'
