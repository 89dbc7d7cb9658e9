-- Every non-empty delivered line as a list of unquoted fields, next to the names in its file's header.
WITH decoded AS (
    SELECT feed, delivery, file_id, line_no, line, true AS readable, ';' AS mark
    FROM feed_lines
    WHERE feed IN ('ft_balance_f', 'ft_posting_f', 'md_account_d')
    UNION ALL
    SELECT feed, delivery, file_id, line_no,
           CASE WHEN feed = 'md_currency_d' THEN latin1 ELSE coalesce(utf8, latin1) END,
           feed = 'md_currency_d' OR utf8 IS NOT NULL, ';'
    FROM (
        SELECT *, try(decode(line)) AS utf8,
               array_to_string([chr(('0x' || code)::INT) FOR code IN regexp_extract_all(hex(line), '..')], '') AS latin1
        FROM dict_feed_lines
        WHERE feed IN ('md_currency_d', 'md_exchange_rate_d', 'md_ledger_account_s')
    )
    UNION ALL
    SELECT 'report', 0, file_id, line_no, line, true, ',' FROM f101_file_lines
),
placed AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY feed, delivery, file_id) AS is_header
    FROM decoded
    WHERE line <> ''
),
cut AS (
    SELECT *, [
        CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(
            mark || CASE WHEN is_header AND line[1] = chr(65279) THEN line[2:] ELSE line END,
            mark || '((?:[^"' || mark || ']|"[^"]*(?:"|$))*)', 1)
    ] AS fields
    FROM placed
)
SELECT cut.feed, cut.delivery, cut.file_id, cut.line_no, cut.is_header, cut.fields,
       [lower(name) FOR name IN header.fields] AS names,
       len(cut.fields) <> len(header.fields) OR len(regexp_extract_all(cut.line, '"')) % 2 = 1
           OR NOT cut.readable AS malformed
FROM cut
JOIN cut AS header USING (feed, delivery, file_id)
WHERE header.is_header
