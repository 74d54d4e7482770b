SELECT fact_key AS fee_key, * EXCLUDE (fact_table, fact_key, kind), kind AS fee_type
FROM refreshed_facts
WHERE fact_table = 'fact_invoice_fees'
