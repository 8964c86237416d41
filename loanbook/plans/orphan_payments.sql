-- uses: stg_payments
-- Clean payments pointing at no raw loan.
SELECT payment_id, loan_id, payment_date, payment_amount
FROM stg_payments
WHERE loan_id IS NULL OR loan_id NOT IN (SELECT loan_id FROM raw_loans WHERE loan_id IS NOT NULL)
