-- Each well-formed data line as a map of column values. A report file is accepted on its own, a feed by delivery.
SELECT feed, delivery, file_id, line_no, map(list(name ORDER BY name), list(field_value ORDER BY name)) AS cell,
       NOT EXISTS (
           SELECT 1 FROM line_faults AS fault
           WHERE fault.feed = line.feed AND fault.delivery = line.delivery
             AND (line.feed <> 'report' OR fault.file_id = line.file_id)
       ) AS accepted
FROM checked_fields AS line
GROUP BY feed, delivery, file_id, line_no
