-- Each raw line as the struct `raw`, beside its stripped fields; missing ones are null.
SELECT
    src_row,
    line AS raw,
    regexp_replace(
        CASE WHEN NOT list_contains(tokens, COLUMNS(line.* EXCLUDE src_row))
            THEN COLUMNS(line.* EXCLUDE src_row) END,
        '^[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+$', '', 'g'
    ) AS '\0',
    line.invoice_no IS NULL OR list_contains(tokens, line.invoice_no) AS lacks_invoice_no
FROM invoice_lines AS line
JOIN (SELECT list(token) AS tokens FROM missing_tokens) ON true
