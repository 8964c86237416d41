-- Every loan row ever loaded: the first load and all later loan records.
SELECT * FROM raw_loans
UNION ALL
SELECT * FROM loan_updates
