SELECT *, len([
    day FOR day IN generate_series(DATE '2018-01-01', DATE '2018-01-31', INTERVAL 1 DAY)
    IF day >= data_actual_date AND day <= data_actual_end_date
])::INT AS days_in_period
FROM md_account_d
WHERE data_actual_date <= DATE '2018-01-31' AND data_actual_end_date >= DATE '2018-01-01'
