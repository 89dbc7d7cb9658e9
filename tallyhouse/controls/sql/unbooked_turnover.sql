SELECT turnover.*, CASE
    WHEN account_rk NOT IN (SELECT account_rk FROM md_account_d) THEN 'unknown_account'
    WHEN sign IS NULL THEN 'no_version'
    WHEN sign = 0 THEN 'unknown_type'
END AS reason
FROM account_turnover AS turnover
LEFT JOIN account_days USING (on_date, account_rk)
WHERE ifnull(sign, 0) = 0
