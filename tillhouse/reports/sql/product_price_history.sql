WITH daily AS (
    SELECT product_key, date_key, unit_price
    FROM purchase_rows
    WHERE unit_price > 0
    GROUP BY product_key, date_key, unit_price
    QUALIFY row_number() OVER (
        PARTITION BY product_key, date_key ORDER BY count(*) DESC, unit_price
    ) = 1
),
islands AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY product_key ORDER BY date_key)
            - row_number() OVER (PARTITION BY product_key, unit_price ORDER BY date_key) AS island
    FROM daily
)
SELECT
    product_key,
    min(date_key) AS from_date_key,
    max(date_key) AS to_date_key,
    count(*) AS selling_days,
    unit_price,
    lag(unit_price) OVER (PARTITION BY product_key ORDER BY min(date_key)) AS previous_price
FROM islands
GROUP BY product_key, unit_price, island
