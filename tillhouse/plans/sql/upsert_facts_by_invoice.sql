SELECT *, false AS is_new FROM stored_facts ANTI JOIN accepted_lines USING (invoice_no)
UNION ALL
SELECT merged.* REPLACE (fact_key + coalesce(highest, 0) AS fact_key), true
FROM merged_facts AS merged
LEFT JOIN (
    SELECT fact_table, max(fact_key) AS highest FROM stored_facts GROUP BY fact_table
) USING (fact_table)
