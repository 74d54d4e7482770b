WITH routes AS (
    SELECT
        CASE
            WHEN is_sale AND is_adjustment THEN 'sale_and_adjustment'
            WHEN is_service AND is_adjustment THEN 'fee_and_adjustment'
            WHEN is_sale THEN 'sale'
            WHEN is_service THEN 'fee'
            WHEN is_adjustment THEN 'adjustment'
            ELSE 'dropped'
        END AS route,
        *
    FROM accepted_lines
    UNION ALL BY NAME
    SELECT unnest(
        ['sale', 'fee', 'adjustment', 'sale_and_adjustment', 'fee_and_adjustment', 'dropped']
    ) AS route
)
SELECT
    route,
    count(src_row) AS line_count,
    coalesce(sum(quantity), 0)::BIGINT AS quantity_sum,
    coalesce(sum(total_amount), 0) AS amount_sum,
    min(src_row) AS first_src_row
FROM routes
GROUP BY route
UNION ALL
SELECT 'rejected', count(*), NULL, NULL, min(src_row) FROM quarantine_invoice_lines
