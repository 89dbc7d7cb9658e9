WITH zeroed AS (
    SELECT from_date, to_date, ledger_account, characteristic, coalesce(COLUMNS('^(.*_(?:rub|val|total))$'), 0) AS "\1",
           ifnull((characteristic = 'А')::INT - (characteristic = 'П')::INT, 0) AS sign
    FROM f101_period_replace
),
checks AS (
    SELECT from_date, to_date, ledger_account, characteristic, rule,
           reported::DECIMAL(38, 8) AS reported, expected::DECIMAL(38, 8) AS expected
    FROM zeroed, LATERAL (VALUES
        ('balance_in_split', balance_in_total, balance_in_rub + balance_in_val),
        ('turn_deb_split', turn_deb_total, turn_deb_rub + turn_deb_val),
        ('turn_cre_split', turn_cre_total, turn_cre_rub + turn_cre_val),
        ('balance_out_split', balance_out_total, balance_out_rub + balance_out_val),
        ('roll_rub', balance_out_rub, balance_in_rub + sign * (turn_deb_rub - turn_cre_rub)),
        ('roll_val', balance_out_val, balance_in_val + sign * (turn_deb_val - turn_cre_val)),
        ('roll_total', balance_out_total, balance_in_total + sign * (turn_deb_total - turn_cre_total))
    ) AS rules(rule, reported, expected)
)
SELECT *, reported - expected AS difference FROM checks WHERE reported <> expected
