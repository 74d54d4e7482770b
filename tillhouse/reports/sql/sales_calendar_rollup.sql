SELECT
    CASE grouping(year, quarter, month)
        WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'all'
    END AS period_level,
    year, quarter, month, country_name,
    count(*) AS line_count,
    count(DISTINCT invoice_no) AS invoices,
    sum(if(is_cancelled, 0, total_amount)) AS gross_amount,
    sum(if(is_cancelled, total_amount, 0)) AS returned_amount,
    sum(total_amount) AS net_amount
FROM stored_sales
JOIN stored_dates USING (date_key)
JOIN stored_countries USING (country_key)
GROUP BY ROLLUP (year, quarter, month), ROLLUP (country_name)
HAVING line_count > 0
