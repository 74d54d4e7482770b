SELECT *, false AS is_new FROM stored_customers
UNION ALL
SELECT
    (SELECT coalesce(max(customer_key), 0) FROM stored_customers)
        + row_number() OVER (ORDER BY customer_key),
    * EXCLUDE customer_key,
    true
FROM build_dim_customer
ANTI JOIN stored_customers USING (customer_id)
