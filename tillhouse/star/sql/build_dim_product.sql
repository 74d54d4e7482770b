WITH winners AS (
    SELECT stock_code, description
    FROM accepted_lines
    WHERE description <> 'UNKNOWN' AND length(description) <= 255
    GROUP BY stock_code, description
    QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY count(*) DESC, min(src_row)) = 1
)
SELECT
    row_number() OVER (ORDER BY stock_code) AS product_key,
    stock_code,
    coalesce(description, 'UNKNOWN') AS description,
    NOT is_service AS is_physical
FROM (SELECT DISTINCT stock_code, is_service FROM accepted_lines)
LEFT JOIN winners USING (stock_code)
