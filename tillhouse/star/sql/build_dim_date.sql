SELECT
    strftime(d, '%Y%m%d')::BIGINT AS date_key,
    d::DATE AS date,
    day(d)::INT AS day,
    month(d)::INT AS month,
    quarter(d)::INT AS quarter,
    year(d)::INT AS year,
    isodow(d)::INT AS day_of_week,
    isodow(d) IN (6, 7) AS is_weekend
FROM (
    SELECT unnest(generate_series(min(invoice_ts)::DATE, max(invoice_ts)::DATE, INTERVAL 1 DAY))
        AS d
    FROM accepted_lines
)
