-- uses: stg_loans, fct_loan_originations, upd_fct=fct_loan_originations(stg_loans->stg_loan_updates)
-- Loan fact over raw loans, merged by loan_id with the update rows loaded after its newest load.
WITH counted AS (
    SELECT * FROM upd_fct
    WHERE loaded_at > (SELECT max(loaded_at) FROM fct_loan_originations)
),
winners AS (
    SELECT * FROM counted
    -- Newest load first; exact ties go to the greater row, column by column, NULL lowest.
    QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY
        loaded_at DESC NULLS LAST, member_id DESC NULLS LAST, issue_date DESC NULLS LAST,
        loan_amount DESC NULLS LAST, funded_amount DESC NULLS LAST, investor_funded_amount DESC NULLS LAST,
        term_months DESC NULLS LAST, interest_rate DESC NULLS LAST, installment DESC NULLS LAST,
        grade DESC NULLS LAST, sub_grade DESC NULLS LAST, loan_purpose DESC NULLS LAST,
        loan_status_category DESC NULLS LAST, loan_status_raw DESC NULLS LAST,
        home_ownership DESC NULLS LAST, annual_income DESC NULLS LAST, debt_to_income DESC NULLS LAST,
        state DESC NULLS LAST, zip_code DESC NULLS LAST, total_payment DESC NULLS LAST,
        total_principal_received DESC NULLS LAST, total_interest_received DESC NULLS LAST,
        total_late_fees DESC NULLS LAST, recoveries DESC NULLS LAST, collection_recovery_fee DESC NULLS LAST,
        net_revenue DESC NULLS LAST, loss_amount DESC NULLS LAST, is_default DESC NULLS LAST,
        last_payment_date DESC NULLS LAST, last_payment_amount DESC NULLS LAST) = 1
)
SELECT * FROM fct_loan_originations
WHERE loan_id NOT IN (SELECT loan_id FROM winners)
UNION ALL
SELECT * FROM winners
