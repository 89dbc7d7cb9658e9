-- Time is cut at every start and end. A piece begins a new row unless the piece before it looks the same.
WITH pieces AS (
    SELECT account_rk, day, lead(day) OVER (PARTITION BY account_rk ORDER BY day) - 1 AS last_day
    FROM (SELECT DISTINCT account_rk, unnest([data_actual_date, data_actual_end_date + 1]) AS day FROM md_account_d)
),
filled AS (
    SELECT account_rk, day, last_day,
           arg_max(struct_pack(account_number, char_type, currency_rk, currency_code), data_actual_date) AS look
    FROM pieces
    JOIN md_account_d USING (account_rk)
    WHERE day >= data_actual_date AND day <= data_actual_end_date
    GROUP BY ALL
),
runs AS (
    SELECT *, last_day - sum(last_day - day + 1) OVER (PARTITION BY account_rk, look ORDER BY day)::INT AS run
    FROM filled
)
SELECT min(day) AS data_actual_date, max(last_day) AS data_actual_end_date, account_rk, unnest(look)
FROM runs
GROUP BY account_rk, look, run
