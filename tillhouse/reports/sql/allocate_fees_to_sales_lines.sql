WITH weighted AS (
    SELECT
        sales_key,
        invoice_no,
        total_amount,
        (coalesce(fee, 0) * 100)::HUGEINT AS cents,
        if(max(abs(total_amount)) OVER (PARTITION BY invoice_no) = 0, 1,
            (abs(total_amount) * 100)::HUGEINT) AS weight
    FROM stored_sales
    LEFT JOIN (
        SELECT invoice_no, sum(total_amount) AS fee FROM stored_fees GROUP BY invoice_no
    ) USING (invoice_no)
),
shares AS (
    SELECT
        *,
        abs(cents) * weight // sum(weight) OVER (PARTITION BY invoice_no) AS whole_cents,
        abs(cents) * weight % sum(weight) OVER (PARTITION BY invoice_no) AS remainder
    FROM weighted
),
topped_up AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY invoice_no ORDER BY remainder DESC, sales_key)
            <= abs(cents) - sum(whole_cents) OVER (PARTITION BY invoice_no) AS gets_cent
    FROM shares
)
SELECT
    sales_key,
    invoice_no,
    ((sign(cents) * (whole_cents + gets_cent::INT))::BIGINT * 0.01)::DECIMAL(38, 2)
        AS allocated_fee,
    total_amount + allocated_fee AS net_amount
FROM topped_up
