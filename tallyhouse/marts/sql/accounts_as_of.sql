SELECT *, count(*) OVER (PARTITION BY account_rk) AS covering_versions
FROM md_account_d
WHERE data_actual_date <= DATE '2018-01-15' AND data_actual_end_date >= DATE '2018-01-15'
QUALIFY data_actual_date = max(data_actual_date) OVER (PARTITION BY account_rk)
