-- Key values held by two or more rows of each raw table.
SELECT 'raw_loans' AS table_name, loan_id AS key_value, count(*)::BIGINT AS occurrences
FROM raw_loans WHERE loan_id IS NOT NULL GROUP BY loan_id HAVING count(*) > 1
UNION ALL
SELECT 'raw_payments', payment_id, count(*)::BIGINT
FROM raw_payments WHERE payment_id IS NOT NULL GROUP BY payment_id HAVING count(*) > 1
UNION ALL
SELECT 'raw_customers', member_id, count(*)::BIGINT
FROM raw_customers WHERE member_id IS NOT NULL GROUP BY member_id HAVING count(*) > 1
