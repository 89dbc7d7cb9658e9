-- Every report, counted over all versions and over the latest ones. Each cell is worked out on its own.
WITH figures AS (
    SELECT *, unnest(['balance_in', 'turn_deb', 'turn_cre', 'balance_out']) AS figure,
           unnest([balance_in, turn_deb, turn_cre, balance_out]) AS amount
    FROM (SELECT *, unnest(if(is_latest, ['all', 'latest'], ['all'])) AS counted FROM report_versions)
),
cells AS (
    SELECT counted, from_date, to_date, chapter, ledger_account, characteristic, figure || '_' || class AS cell,
           CASE WHEN NOT bool_and(currency_class = class AND amount IS NULL)
                THEN ifnull(sum(amount) FILTER (class IN (currency_class, 'total')), 0)::DECIMAL(23, 8)
           END AS amount
    FROM (SELECT *, unnest(['rub', 'val', 'total']) AS class FROM figures)
    GROUP BY ALL
)
PIVOT cells ON cell IN (
    'balance_in_rub', 'balance_in_val', 'balance_in_total', 'turn_deb_rub', 'turn_deb_val', 'turn_deb_total',
    'turn_cre_rub', 'turn_cre_val', 'turn_cre_total', 'balance_out_rub', 'balance_out_val', 'balance_out_total'
) USING any_value(amount)
