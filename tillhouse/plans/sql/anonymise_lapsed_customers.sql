WITH billed AS (
    SELECT * FROM stored_facts WHERE fact_table <> 'fact_inventory_adjustments'
), period AS (
    SELECT strftime(max(date) - 364, '%Y%m%d')::BIGINT AS first_key FROM stored_dates
), last_seen AS (
    SELECT customer_key, max(date_key) AS last_key FROM billed GROUP BY customer_key
), anonymous AS (
    SELECT coalesce(min(customer_key) FILTER (customer_id = '-1'), max(customer_key) + 1) AS target
    FROM stored_customers
), judged AS (
    SELECT *, coalesce(customer_id <> '-1' AND last_key < first_key, false) AS is_anonymised
    FROM billed
    LEFT JOIN stored_customers USING (customer_key)
    LEFT JOIN last_seen USING (customer_key)
    JOIN period ON true
    JOIN anonymous ON true
)
SELECT
    fact_table,
    fact_key,
    if(is_anonymised, target, customer_key) AS customer_key,
    if(is_anonymised, '-1', customer_id) AS customer_id,
    date_key,
    total_amount,
    is_anonymised
FROM judged
