WITH monthly AS (
    SELECT year, month, product_key, sum(quantity)::BIGINT AS bought, sum(total_amount) AS paid
    FROM purchase_rows
    JOIN stored_dates USING (date_key)
    SEMI JOIN stocked_products USING (product_key)
    GROUP BY ALL
), paired AS (
    SELECT
        year, month, product_key,
        coalesce(now.bought, 0) AS units,
        coalesce(earlier.bought, 0) AS prior_units,
        coalesce(now.paid, 0)::DECIMAL(38, 2) AS amount,
        coalesce(earlier.paid, 0)::DECIMAL(38, 2) AS prior_amount
    FROM monthly AS now
    FULL JOIN (SELECT * REPLACE (year + 1 AS year) FROM monthly) AS earlier
        USING (year, month, product_key)
), in_cents AS (
    SELECT *, units > 0 AND prior_units > 0 AS in_both,
        (units - prior_units) * (prior_amount * 100)::HUGEINT AS scaled
    FROM paired
    SEMI JOIN (
        SELECT year, month FROM stored_dates INTERSECT SELECT year + 1, month FROM stored_dates
    ) USING (year, month)
)
SELECT
    * EXCLUDE (in_both, scaled),
    (if(in_both, sign(scaled) * ((2 * abs(scaled) + prior_units) // (2 * prior_units)), 0)
        ::DECIMAL(30, 0) * 0.01)::DECIMAL(38, 2) AS volume_effect,
    if(in_both, amount - prior_amount - volume_effect, 0)::DECIMAL(38, 2) AS price_effect,
    if(in_both, 0, amount - prior_amount)::DECIMAL(38, 2) AS range_effect
FROM in_cents
