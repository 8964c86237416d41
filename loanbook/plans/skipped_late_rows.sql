-- uses: stg_loans, fct_loan_originations, stg_payments, fct_payments, upd_payments=stg_payments(raw_payments->payment_updates)
-- Update rows an incremental run skips: no load time, or loaded at or before the fact's newest load.
SELECT 'loan_updates' AS source, loan_id AS record_id, loaded_at,
       CASE WHEN loaded_at IS NULL THEN 'NO_LOAD_TIME' ELSE 'LATE' END AS reason
FROM stg_loan_updates
WHERE loaded_at IS NULL OR loaded_at <= (SELECT max(loaded_at) FROM fct_loan_originations)
UNION ALL
SELECT 'payment_updates', payment_id, loaded_at,
       CASE WHEN loaded_at IS NULL THEN 'NO_LOAD_TIME' ELSE 'LATE' END
FROM upd_payments
WHERE loaded_at IS NULL OR loaded_at <= (SELECT max(loaded_at) FROM fct_payments)
