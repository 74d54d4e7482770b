WITH aged AS (
    SELECT
        customer_key,
        total_amount,
        date_trunc('month', min(date) OVER (PARTITION BY customer_key))::DATE AS cohort_month,
        date_diff('month', cohort_month, date) AS months_since
    FROM known_purchases
),
grid AS (
    SELECT
        cohort_month,
        count(DISTINCT customer_key) AS cohort_size,
        unnest(range(1 + date_diff('month', cohort_month, (SELECT max(date) FROM stored_dates))))
            AS months_since
    FROM aged
    GROUP BY cohort_month
)
SELECT
    cohort_month,
    months_since::INT AS months_since,
    cohort_size,
    count(DISTINCT customer_key) AS active_customers,
    active_customers / cohort_size AS retention,
    coalesce(sum(total_amount), 0) AS amount
FROM grid
LEFT JOIN aged USING (cohort_month, months_since)
GROUP BY cohort_month, months_since, cohort_size
