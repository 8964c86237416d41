-- uses: stg_loans, fct_loan_originations
-- Loans in grace or delinquent, with unpaid principal.
SELECT loan_id, member_id, grade, loan_status_category, loan_status_raw, loan_amount,
       loan_amount - total_principal_received AS outstanding_principal, last_payment_date
FROM fct_loan_originations WHERE loan_status_category IN ('WATCH', 'DELINQUENT')
