-- One row per well-formed data line and table column: the field's text, its value and the rule it breaks.
WITH bound AS (
    SELECT feed, delivery, file_id, line_no, name, kind, required, width,
           nullif(fields[list_position(names, name)], '') AS field_text
    FROM split_lines
    JOIN feed_columns USING (feed)
    WHERE NOT is_header AND NOT malformed
),
valued AS (
    SELECT *, CASE
        WHEN kind = 'text' THEN field_text
        WHEN kind LIKE '% date' AND field_text LIKE '%0000%' THEN NULL
        WHEN kind = 'iso date' AND regexp_full_match(field_text, '\d{4}-\d\d?-\d\d?')
            THEN try_strptime(field_text, '%Y-%m-%d')::DATE::VARCHAR
        WHEN kind = 'dotted date' AND regexp_full_match(field_text, '\d\d?\.\d\d?\.\d{4}')
            THEN try_strptime(field_text, '%d.%m.%Y')::DATE::VARCHAR
        WHEN kind = 'dashed date' AND regexp_full_match(field_text, '\d\d?-\d\d?-\d{4}')
            THEN try_strptime(field_text, '%d-%m-%Y')::DATE::VARCHAR
        WHEN kind = 'int' AND regexp_full_match(field_text, '[+-]?\d+') THEN try_cast(field_text AS INT)::VARCHAR
        WHEN kind = 'bigint' AND regexp_full_match(field_text, '[+-]?\d+') THEN try_cast(field_text AS BIGINT)::VARCHAR
        WHEN NOT regexp_full_match(field_text, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN NULL
        WHEN kind = 'amount' THEN try_cast(field_text AS DECIMAL(23, 8))::VARCHAR
        WHEN kind = 'rate' THEN try_cast(field_text AS DECIMAL(14, 8))::VARCHAR
    END AS field_value
    FROM bound
)
SELECT *, CASE
    WHEN field_text IS NULL THEN CASE WHEN required THEN 'required' END
    WHEN length(field_text) > width THEN 'too_long'
    WHEN field_value IS NULL THEN CASE WHEN kind LIKE '% date' THEN 'bad_date' ELSE 'bad_number' END
END AS rule
FROM valued
