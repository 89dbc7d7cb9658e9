WITH stored_keys AS (
    SELECT 'ft_balance_f' AS feed, NULL::INT AS since, on_date AS day, account_rk AS record FROM ft_balance_f
    UNION ALL SELECT 'md_account_d', NULL, data_actual_date, account_rk FROM md_account_d
    UNION ALL SELECT 'md_currency_d', NULL, data_actual_date, currency_rk FROM md_currency_d
    UNION ALL SELECT 'md_exchange_rate_d', NULL, data_actual_date, currency_rk FROM md_exchange_rate_d
    UNION ALL SELECT 'md_ledger_account_s', NULL, start_date, ledger_account FROM md_ledger_account_s
    UNION ALL
    SELECT feed, delivery, coalesce(cell['on_date'], cell['data_actual_date'], cell['start_date'])::DATE,
           coalesce(cell['account_rk'], cell['currency_rk'], cell['ledger_account'])::BIGINT
    FROM delivered_rows
    JOIN load_steps USING (feed, delivery)
    WHERE status = 'success'
)
SELECT delivery, step, 'ds.' || feed AS table_name, status, rows_loaded,
       CASE WHEN feed = 'ft_posting_f' THEN coalesce(
           (SELECT arg_max(earlier.rows_loaded, earlier.delivery) FROM load_steps AS earlier
            WHERE earlier.feed = this.feed AND earlier.status = 'success' AND earlier.delivery <= this.delivery),
           (SELECT count(*) FROM ft_posting_f))
       ELSE (SELECT count(DISTINCT (day, record)) FROM stored_keys
             WHERE stored_keys.feed = this.feed AND (since IS NULL OR since <= this.delivery))
       END AS table_rows
FROM load_steps AS this
