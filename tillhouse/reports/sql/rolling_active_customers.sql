WITH visits AS (
    SELECT
        customer_key,
        date AS bought_on,
        date - lag(date) OVER (PARTITION BY customer_key ORDER BY date) AS days_away
    FROM (SELECT DISTINCT customer_key, date FROM known_purchases)
)
SELECT
    date,
    count(*) FILTER (bought_on = date) AS active_1,
    count(DISTINCT customer_key) FILTER (bought_on > date - 30) AS active_30,
    count(DISTINCT customer_key) AS active_365,
    count(*) FILTER (bought_on = date AND days_away IS NULL) AS new_customers,
    count(*) FILTER (bought_on = date AND days_away > 90) AS won_back
FROM stored_dates
LEFT JOIN visits ON bought_on BETWEEN date - 364 AND date
GROUP BY date
