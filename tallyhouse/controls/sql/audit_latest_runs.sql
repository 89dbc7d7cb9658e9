SELECT if(table_name = 'dm.dm_f101_round_f', 'report', 'daily_marts') AS list_name,
       row_number() OVER (PARTITION BY list_name ORDER BY start_time DESC NULLS LAST, log_id)::INT AS row_no,
       * REPLACE (rows_loaded::BIGINT AS rows_loaded)
FROM etl_log
WHERE table_name IN ('dm.dm_account_turnover_f', 'dm.dm_account_balance_f', 'dm.dm_f101_round_f')
QUALIFY row_no <= if(list_name = 'report', 5, 20)
