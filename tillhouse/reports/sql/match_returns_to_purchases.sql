-- Walks through each customer's returns of a product in turn, counting the units taken so far.
WITH RECURSIVE movements AS MATERIALIZED (
    SELECT
        customer_key, product_key, sales_key, is_cancelled,
        abs(quantity::BIGINT) AS units,
        (sum(greatest(quantity, 0)) OVER in_time)::BIGINT AS bought,
        count(*) FILTER (is_cancelled) OVER in_time AS return_no
    FROM stored_sales
    JOIN stored_customers USING (customer_key)
    WHERE customer_id <> '-1' AND if(is_cancelled, quantity < 0, quantity > 0)
    WINDOW in_time AS (
        PARTITION BY customer_key, product_key ORDER BY date_key, time_key, sales_key
    )
),
taken AS (
    SELECT *, 0::BIGINT AS low, least(units, bought) AS high
    FROM movements
    WHERE is_cancelled AND return_no = 1
    UNION ALL
    SELECT later.*, taken.high, least(taken.high + later.units, later.bought)
    FROM taken
    JOIN movements AS later USING (customer_key, product_key)
    WHERE later.is_cancelled AND later.return_no = taken.return_no + 1
)
SELECT
    taken.sales_key AS return_key,
    purchase.sales_key AS purchase_key,
    customer_key,
    product_key,
    least(high, purchase.bought) - greatest(low, purchase.bought - purchase.units) AS units
FROM taken
JOIN movements AS purchase USING (customer_key, product_key)
WHERE NOT purchase.is_cancelled
    AND least(high, purchase.bought) > greatest(low, purchase.bought - purchase.units)
UNION ALL
SELECT sales_key, NULL, customer_key, product_key, units - (high - low)
FROM taken
WHERE units > high - low
