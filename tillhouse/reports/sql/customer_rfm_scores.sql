SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
FROM (
    SELECT
        customer_key,
        ((SELECT max(date) FROM stored_dates) - max(date))::INT AS recency_days,
        count(DISTINCT invoice_no) AS frequency,
        sum(total_amount) AS monetary
    FROM known_purchases
    GROUP BY customer_key
)
