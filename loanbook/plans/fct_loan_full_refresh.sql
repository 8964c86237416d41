-- uses: fct_all=fct_loan_originations(stg_loans->stg_loans_with_updates)
-- Loan fact rebuilt over every loan row ever loaded, without merging.
SELECT * FROM fct_all
