-- uses: stg_payments, fct_payments, upd_stg=stg_payments(raw_payments->payment_updates), upd_fct=fct_payments(stg_payments->upd_stg)
-- Payment fact over raw payments, merged by payment_id with the update rows loaded after its newest load.
WITH counted AS (
    SELECT * FROM upd_fct
    WHERE loaded_at > (SELECT max(loaded_at) FROM fct_payments)
),
winners AS (
    SELECT * FROM counted
    -- Newest load first; exact ties go to the greater row, column by column, NULL lowest.
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY
        loaded_at DESC NULLS LAST, loan_id DESC NULLS LAST, payment_date DESC NULLS LAST,
        payment_amount DESC NULLS LAST, principal_amount DESC NULLS LAST, interest_amount DESC NULLS LAST,
        late_fee_amount DESC NULLS LAST, outstanding_balance DESC NULLS LAST,
        payment_classification DESC NULLS LAST, payment_status DESC NULLS LAST) = 1
)
SELECT * FROM fct_payments
WHERE payment_id NOT IN (SELECT payment_id FROM winners)
UNION ALL
SELECT * FROM winners
