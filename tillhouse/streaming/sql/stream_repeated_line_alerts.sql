SELECT * EXCLUDE copies, unnest(generate_series(2, copies)) AS copy_no
FROM (
    SELECT * EXCLUDE (src_row, total_amount), count(*) AS copies
    FROM clean_invoice_lines
    GROUP BY ALL
)
