-- Rows without a key in each raw table.
SELECT 'raw_loans' AS table_name, 'loan_id' AS key_column, count_if(loan_id IS NULL)::BIGINT AS null_rows,
       count_if(loan_id IS NULL) = 0 AS passed FROM raw_loans
UNION ALL
SELECT 'raw_payments', 'payment_id', count_if(payment_id IS NULL)::BIGINT, count_if(payment_id IS NULL) = 0
FROM raw_payments
UNION ALL
SELECT 'raw_customers', 'member_id', count_if(member_id IS NULL)::BIGINT, count_if(member_id IS NULL) = 0
FROM raw_customers
