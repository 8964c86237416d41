-- Staged payments: rows with an amount, classified LATE, MISSED or ON_TIME.
SELECT
    payment_id, loan_id, payment_date,
    payment_amnt AS payment_amount, principal_amnt AS principal_amount, interest_amnt AS interest_amount,
    late_fee_amnt AS late_fee_amount, outstanding_balance,
    CASE WHEN late_fee_amnt > 0 THEN 'LATE' WHEN payment_amnt = 0 THEN 'MISSED' ELSE 'ON_TIME' END
        AS payment_classification,
    upper(trim(payment_status, ' ')) AS payment_status,
    loaded_at
FROM raw_payments
WHERE payment_amnt IS NOT NULL
