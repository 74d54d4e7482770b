WITH RECURSIVE sold AS MATERIALIZED (
    SELECT * FROM accepted_lines WHERE is_sale AND stock_code NOT IN ('B', 'nan', '')
),
traits AS MATERIALIZED (
    SELECT stock_code, 'named ' || description AS trait
    FROM sold
    WHERE description NOT IN ('UNKNOWN', '')
    UNION
    SELECT
        stock_code,
        'coded '
            || translate(stock_code, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
    FROM sold
),
reached AS (
    SELECT DISTINCT stock_code, stock_code AS other FROM sold
    UNION
    SELECT reached.stock_code, there.stock_code
    FROM reached
    JOIN traits AS here ON here.stock_code = reached.other
    JOIN traits AS there USING (trait)
)
SELECT
    stock_code,
    group_code,
    count(*) OVER (PARTITION BY group_code) AS group_size,
    (sum(line_count) OVER (PARTITION BY group_code))::BIGINT AS group_lines
FROM (SELECT stock_code, min(other) AS group_code FROM reached GROUP BY stock_code)
JOIN (SELECT stock_code, count(*) AS line_count FROM sold GROUP BY stock_code) USING (stock_code)
