WITH frequencies AS (
    SELECT
        column_name,
        CASE WHEN field NOT IN (SELECT token FROM missing_tokens) THEN field END AS value,
        count(*) AS copies
    FROM invoice_lines UNPIVOT INCLUDE NULLS (field FOR column_name IN (COLUMNS(* EXCLUDE src_row)))
    GROUP BY column_name, field
)
SELECT
    column_name,
    coalesce(sum(copies) FILTER (value IS NULL), 0)::BIGINT AS missing_count,
    coalesce(sum(copies) FILTER (value IS NOT NULL), 0)::BIGINT AS present_count,
    coalesce(sum(copies) FILTER (
        regexp_matches(value, '^[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+$')
    ), 0)::BIGINT AS padded_count,
    count(value) AS distinct_count,
    max(length(value))::INT AS max_length,
    first(value ORDER BY copies DESC, value) FILTER (value IS NOT NULL) AS top_value,
    max(copies) FILTER (value IS NOT NULL) AS top_count
FROM frequencies
GROUP BY column_name
