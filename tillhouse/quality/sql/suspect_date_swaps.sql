SELECT *
FROM (
    SELECT
        src_row,
        invoice_ts::DATE AS date_as_read,
        CASE WHEN is_ambiguous THEN strftime(invoice_ts, '%Y-%d-%m') END::DATE AS likely_date,
        last_value(CASE WHEN NOT is_ambiguous THEN invoice_ts::DATE END IGNORE NULLS)
            OVER (ORDER BY src_row) AS neighbour_date
    FROM parse_invoice_timestamps
)
WHERE abs(likely_date - neighbour_date) <= 3
