WITH attempts AS (
    SELECT
        1 AS attempt,
        count(*) AS lines_read,
        count(reason) AS lines_rejected,
        min(src_row) FILTER (reason IS NOT NULL) AS first_rejected_row
    FROM judged_lines
    UNION ALL
    SELECT 2, count(*), 0, NULL FROM accepted_lines
)
SELECT
    attempt,
    fact_table,
    if(is_refreshed, 'published', 'refused') AS status,
    lines_read, lines_rejected, first_rejected_row, row_count, amount_sum
FROM attempts
JOIN fact_totals_by_state ON is_refreshed = (lines_rejected = 0)
