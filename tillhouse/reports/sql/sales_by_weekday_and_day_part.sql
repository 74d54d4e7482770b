SELECT
    day_of_week,
    coalesce(time_of_day, 'Tối/Đêm') AS time_of_day,
    count(DISTINCT invoice_no) AS invoices,
    count(*) AS line_count,
    sum(total_amount) AS amount,
    sum(total_amount)::DOUBLE / max(such_days) AS amount_per_day
FROM purchase_rows
JOIN (
    SELECT *, count(*) OVER (PARTITION BY day_of_week) AS such_days FROM stored_dates
) USING (date_key)
LEFT JOIN day_parts USING (time_key)
GROUP BY 1, 2
