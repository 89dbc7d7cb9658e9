SELECT DISTINCT ON (on_date, account_rk) on_date, account_rk, currency_rk, balance_out
FROM balance_versions
ORDER BY delivery DESC NULLS LAST, file_id DESC, line_no DESC
