-- Raw loans with a negative amount.
SELECT loan_id, loan_amnt FROM raw_loans WHERE loan_amnt < 0
