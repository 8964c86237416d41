-- uses: stg_loans
-- Loan fact: staged loans with net revenue, loss and a default flag.
SELECT
    loan_id, member_id, issue_date, loan_amnt AS loan_amount, funded_amnt AS funded_amount,
    funded_amnt_inv AS investor_funded_amount, term_months, int_rate AS interest_rate, installment, grade,
    sub_grade, loan_purpose, loan_status_category, loan_status_raw, home_ownership, annual_inc AS annual_income,
    dti AS debt_to_income, addr_state AS state, zip_code, total_pymnt AS total_payment,
    total_rec_prncp AS total_principal_received, total_rec_int AS total_interest_received,
    total_rec_late_fee AS total_late_fees, recoveries, collection_recovery_fee,
    total_rec_int + total_rec_late_fee + recoveries - collection_recovery_fee AS net_revenue,
    CASE WHEN loan_status_category IN ('DEFAULT', 'CHARGED_OFF') THEN loan_amnt - total_pymnt ELSE 0.0 END
        AS loss_amount,
    loan_status_category IN ('DEFAULT', 'CHARGED_OFF') AS is_default,
    last_payment_date, last_payment_amount, loaded_at
FROM stg_loans
