-- The outcome for each delivery and feed, when the first failure ends a delivery.
WITH planned AS (
    SELECT delivery, unnest(range(1, 7))::INT AS step,
           unnest(['ft_balance_f', 'ft_posting_f', 'md_account_d',
                   'md_currency_d', 'md_exchange_rate_d', 'md_ledger_account_s']) AS feed
    FROM (SELECT DISTINCT delivery FROM split_lines WHERE feed <> 'report')
),
judged AS (
    SELECT *, min(step) FILTER (data_lines IS NULL OR faults > 0) OVER (PARTITION BY delivery) AS failing_step
    FROM planned
    LEFT JOIN (SELECT feed, delivery, count(*) FILTER (NOT is_header) AS data_lines FROM split_lines GROUP BY ALL)
        USING (feed, delivery)
    LEFT JOIN (SELECT feed, delivery, count(*) AS faults FROM line_faults GROUP BY ALL) USING (feed, delivery)
)
SELECT delivery, step, feed,
       CASE WHEN step = failing_step THEN 'error' WHEN step > failing_step THEN 'skipped' ELSE 'success' END AS status,
       CASE status WHEN 'success' THEN data_lines WHEN 'error' THEN 0 END AS rows_loaded
FROM judged
