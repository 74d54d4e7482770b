SELECT
    product_key,
    stock_code,
    if(is_updated, offered, description) AS description,
    is_physical,
    CASE WHEN is_new THEN 'inserted' WHEN is_updated THEN 'updated' ELSE 'unchanged' END AS action,
    CASE WHEN is_updated THEN description END AS previous_description
FROM (
    SELECT
        member.*,
        incoming.description AS offered,
        offered NOT IN ('UNKNOWN', '', member.description) AS is_updated
    FROM merge_dim_product AS member
    LEFT JOIN build_dim_product AS incoming USING (stock_code)
)
