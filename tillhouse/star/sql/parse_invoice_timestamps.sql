WITH parts AS (
    SELECT
        src_row,
        invoice_date,
        regexp_extract(invoice_date, '^(\d{4})-(\d\d)-(\d\d)(?:[ T](\d\d?:\d\d(?::\d\d)?))?$',
            ['y', 'a', 'b', 'clock']) AS iso,
        regexp_extract(invoice_date, '^(\d\d?)/(\d\d?)/(\d{4})(?: (\d\d?:\d\d(?::\d\d)?))?$',
            ['a', 'b', 'y', 'clock']) AS slashed
    FROM stripped_lines
),
readings AS (
    SELECT
        src_row,
        invoice_date,
        TRY_CAST(concat_ws('-', iso.y, iso.a, iso.b) AS DATE) AS as_iso,
        TRY_CAST(concat_ws('-', slashed.y, slashed.a, slashed.b) AS DATE) AS month_first,
        TRY_CAST(concat_ws('-', slashed.y, slashed.b, slashed.a) AS DATE) AS day_first,
        coalesce(as_iso, month_first, day_first) AS real_day,
        coalesce(TRY_CAST(split_part(iso.clock || slashed.clock, ':', 1) AS INT), 0) AS h,
        coalesce(TRY_CAST(split_part(iso.clock || slashed.clock, ':', 2) AS INT), 0) AS m,
        coalesce(TRY_CAST(split_part(iso.clock || slashed.clock, ':', 3) AS INT), 0) AS s
    FROM parts
)
SELECT
    src_row,
    CASE WHEN year(real_day) BETWEEN 1678 AND 2261 AND h < 24 AND m < 60 AND s < 60
        THEN real_day + to_seconds(h * 3600 + m * 60 + s) END AS invoice_ts,
    CASE
        WHEN invoice_date IS NULL THEN 'missing'
        WHEN invoice_ts IS NULL THEN 'unreadable'
        WHEN as_iso IS NOT NULL THEN 'iso'
        WHEN month_first IS NOT NULL THEN 'month_first'
        ELSE 'day_first'
    END AS date_form,
    date_form = 'month_first' AND day(real_day) <= 12 AND day(real_day) <> month(real_day)
        AS is_ambiguous
FROM readings
