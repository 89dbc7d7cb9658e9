WITH good AS (
    SELECT feed, file_id, line_no, cell
    FROM delivered_rows AS line
    WHERE feed = 'ft_posting_f' AND NOT EXISTS (
        SELECT 1 FROM line_faults AS fault
        WHERE fault.feed = line.feed AND fault.file_id = line.file_id
          AND (fault.line_no = line.line_no OR fault.rule = 'missing_column'))
)
SELECT delivery,
       count(*) FILTER (NOT is_header) AS data_lines,
       count(cell) AS accepted_lines,
       data_lines - accepted_lines AS quarantined_lines,
       coalesce(sum(cell['credit_amount']::DECIMAL(23, 8)), 0) AS credit_total,
       coalesce(sum(cell['debet_amount']::DECIMAL(23, 8)), 0) AS debet_total,
       min(cell['oper_date']::DATE) AS first_date,
       max(cell['oper_date']::DATE) AS last_date
FROM split_lines
LEFT JOIN good USING (feed, file_id, line_no)
WHERE feed = 'ft_posting_f'
GROUP BY delivery
