-- Every fault in the delivered feeds and in the edited report files.
SELECT feed, delivery, file_id, line_no, name AS column_name, rule, field_text
FROM checked_fields
WHERE rule IS NOT NULL
  AND (feed, file_id, name) IN (SELECT (feed, file_id, unnest(names)) FROM split_lines WHERE is_header)
UNION ALL
SELECT feed, delivery, file_id, line_no, '', 'malformed', NULL
FROM split_lines
WHERE malformed AND NOT is_header
UNION ALL
SELECT feed, delivery, file_id, line_no, name, 'missing_column', NULL
FROM split_lines
JOIN feed_columns USING (feed)
WHERE is_header AND must_name AND NOT list_contains(names, name)
UNION ALL
SELECT feed, delivery, file_id, line_no, '', 'unknown_column', NULL
FROM split_lines
WHERE is_header AND feed = 'report'
  AND len(names) > (SELECT count(*) FROM feed_columns WHERE feed = 'report' AND list_contains(names, name))
