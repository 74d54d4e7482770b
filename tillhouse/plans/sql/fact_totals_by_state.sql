-- Control totals of each fact, as stored and as a full refresh leaves it.
SELECT
    is_refreshed,
    fact_table,
    count(fact_key) AS row_count,
    coalesce(sum(quantity), 0)::BIGINT AS quantity_sum,
    coalesce(sum(total_amount), 0) AS amount_sum,
    count(DISTINCT product_key) AS products
FROM (
    SELECT false AS is_refreshed, * FROM stored_facts
    UNION ALL BY NAME
    SELECT true AS is_refreshed, * FROM refreshed_facts
    UNION ALL BY NAME
    SELECT unnest([false, true]) AS is_refreshed, * FROM fact_names
)
GROUP BY is_refreshed, fact_table
