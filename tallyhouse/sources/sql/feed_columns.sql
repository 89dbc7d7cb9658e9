-- The columns of each feed's table, in order, with what a delivered field has to be.
SELECT *, feed <> 'md_ledger_account_s' OR name IN ('ledger_account', 'start_date', 'end_date') AS must_name
FROM (VALUES
    ('ft_balance_f', 1, 'on_date', 'dotted date', true, NULL),
    ('ft_balance_f', 2, 'account_rk', 'bigint', true, NULL),
    ('ft_balance_f', 3, 'currency_rk', 'bigint', false, NULL),
    ('ft_balance_f', 4, 'balance_out', 'amount', false, NULL),
    ('ft_posting_f', 1, 'oper_date', 'dashed date', true, NULL),
    ('ft_posting_f', 2, 'credit_account_rk', 'bigint', true, NULL),
    ('ft_posting_f', 3, 'debet_account_rk', 'bigint', true, NULL),
    ('ft_posting_f', 4, 'credit_amount', 'amount', false, NULL),
    ('ft_posting_f', 5, 'debet_amount', 'amount', false, NULL),
    ('md_account_d', 1, 'data_actual_date', 'iso date', true, NULL),
    ('md_account_d', 2, 'data_actual_end_date', 'iso date', true, NULL),
    ('md_account_d', 3, 'account_rk', 'bigint', true, NULL),
    ('md_account_d', 4, 'account_number', 'text', true, 20),
    ('md_account_d', 5, 'char_type', 'text', true, 1),
    ('md_account_d', 6, 'currency_rk', 'bigint', true, NULL),
    ('md_account_d', 7, 'currency_code', 'text', true, 3),
    ('md_currency_d', 1, 'currency_rk', 'bigint', true, NULL),
    ('md_currency_d', 2, 'data_actual_date', 'iso date', true, NULL),
    ('md_currency_d', 3, 'data_actual_end_date', 'iso date', false, NULL),
    ('md_currency_d', 4, 'currency_code', 'text', false, NULL),
    ('md_currency_d', 5, 'code_iso_char', 'text', false, NULL),
    ('md_exchange_rate_d', 1, 'data_actual_date', 'iso date', true, NULL),
    ('md_exchange_rate_d', 2, 'data_actual_end_date', 'iso date', false, NULL),
    ('md_exchange_rate_d', 3, 'currency_rk', 'bigint', true, NULL),
    ('md_exchange_rate_d', 4, 'reduced_cource', 'rate', false, NULL),
    ('md_exchange_rate_d', 5, 'code_iso_num', 'text', false, 3),
    ('md_ledger_account_s', 1, 'chapter', 'text', false, 1),
    ('md_ledger_account_s', 2, 'chapter_name', 'text', false, 16),
    ('md_ledger_account_s', 3, 'section_number', 'int', false, NULL),
    ('md_ledger_account_s', 4, 'section_name', 'text', false, 22),
    ('md_ledger_account_s', 5, 'subsection_name', 'text', false, 21),
    ('md_ledger_account_s', 6, 'ledger1_account', 'int', false, NULL),
    ('md_ledger_account_s', 7, 'ledger1_account_name', 'text', false, 47),
    ('md_ledger_account_s', 8, 'ledger_account', 'bigint', true, NULL),
    ('md_ledger_account_s', 9, 'ledger_account_name', 'text', false, 153),
    ('md_ledger_account_s', 10, 'characteristic', 'text', false, 1),
    ('md_ledger_account_s', 11, 'start_date', 'iso date', true, NULL),
    ('md_ledger_account_s', 12, 'end_date', 'iso date', false, NULL)
) AS declared(feed, place, name, kind, required, width)
UNION ALL
SELECT 'report', 0, name, kind, false, width, false
FROM (VALUES
    ('from_date', 'iso date', NULL),
    ('to_date', 'iso date', NULL),
    ('chapter', 'text', 1),
    ('ledger_account', 'text', 5),
    ('characteristic', 'text', 1)
) AS declared(name, kind, width)
UNION ALL
SELECT 'report', 0, unnest([figure || '_rub', figure || '_val', figure || '_total']), 'amount', false, NULL, false
FROM (VALUES ('balance_in'), ('turn_deb'), ('turn_cre'), ('balance_out')) AS figures(figure)
