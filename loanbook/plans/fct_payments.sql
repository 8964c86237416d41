-- uses: stg_payments
-- Payment fact: the staged payments unchanged.
SELECT payment_id, loan_id, payment_date, payment_amount, principal_amount, interest_amount, late_fee_amount,
       outstanding_balance, payment_classification, payment_status, loaded_at
FROM stg_payments
