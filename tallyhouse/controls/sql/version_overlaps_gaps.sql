WITH versions AS (
    SELECT dimension, record_key, version_start, ifnull(ends, DATE 'infinity') AS ends
    FROM (
        SELECT 'md_account_d', account_rk, data_actual_date, data_actual_end_date FROM md_account_d
        UNION ALL
        SELECT 'md_currency_d', currency_rk, data_actual_date, data_actual_end_date FROM md_currency_d
        UNION ALL
        SELECT 'md_exchange_rate_d', currency_rk, data_actual_date, data_actual_end_date FROM md_exchange_rate_d
        UNION ALL
        SELECT 'md_ledger_account_s', ledger_account, start_date, end_date FROM md_ledger_account_s
    ) AS stacked(dimension, record_key, version_start, ends)
),
reached AS (
    SELECT *, (
        SELECT max(earlier.ends) FROM versions AS earlier
        WHERE earlier.dimension = this.dimension AND earlier.record_key = this.record_key
          AND earlier.version_start < this.version_start AND earlier.ends >= earlier.version_start
    ) AS reach
    FROM versions AS this
    WHERE ends >= version_start
)
SELECT dimension, record_key, version_start, 'inverted' AS issue, version_start AS from_date, ends AS to_date
FROM versions WHERE ends < version_start
UNION ALL
SELECT dimension, record_key, version_start, 'overlap', version_start, nullif(least(ends, reach), DATE 'infinity')
FROM reached WHERE version_start <= reach
UNION ALL
SELECT dimension, record_key, version_start, 'gap', reach + 1, version_start - 1
FROM reached WHERE version_start - 1 > reach
