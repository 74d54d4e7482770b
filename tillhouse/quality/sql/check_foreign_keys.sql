WITH members AS (
    SELECT column_name, value, true AS is_member FROM candidate_cells WHERE table_name LIKE 'dim%'
    UNION
    SELECT 'time_key', time_key::VARCHAR, true FROM day_parts
)
SELECT
    table_name,
    column_name,
    count(value) FILTER (is_member IS NULL) AS violations,
    count(DISTINCT value) FILTER (is_member IS NULL) AS orphan_keys,
    min(value::BIGINT) FILTER (is_member IS NULL) AS lowest_orphan
FROM candidate_cells
LEFT JOIN members USING (column_name, value)
WHERE table_name LIKE 'fact%'
    AND column_name IN ('customer_key', 'product_key', 'date_key', 'time_key', 'country_key')
GROUP BY table_name, column_name
