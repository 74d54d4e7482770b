WITH grid AS (
    SELECT *, unnest((SELECT list(date_key) FROM stored_dates)) AS date_key FROM stored_countries
),
daily AS (
    SELECT country_name, date, coalesce(sum(total_amount), 0) AS net_amount
    FROM grid
    JOIN stored_dates USING (date_key)
    LEFT JOIN stored_sales USING (country_key, date_key)
    GROUP BY country_name, date
)
SELECT
    today.*,
    sum(earlier.net_amount) FILTER (today.date - earlier.date < 7) AS week_amount,
    sum(earlier.net_amount) FILTER (year(earlier.date) = year(today.date)) AS year_to_date,
    sum(earlier.net_amount) FILTER (today.date - earlier.date = 364) AS last_year_amount
FROM daily AS today
JOIN daily AS earlier
    ON earlier.country_name = today.country_name AND today.date - earlier.date BETWEEN 0 AND 366
GROUP BY ALL
