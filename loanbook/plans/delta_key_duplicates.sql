-- uses: stg_loans, fct_loan_originations, stg_payments, fct_payments
-- Keys repeated among the update rows a fact merge would apply, with their distinct versions.
SELECT 'loan_updates' AS source, u.loan_id AS record_id, count(*)::BIGINT AS occurrences,
       count(DISTINCT u)::BIGINT AS versions, max(u.loaded_at) AS latest_loaded_at
FROM loan_updates AS u
WHERE u.loan_amnt > 0 AND u.loaded_at > (SELECT max(loaded_at) FROM fct_loan_originations)
GROUP BY u.loan_id
HAVING count(*) > 1
UNION ALL
SELECT 'payment_updates', p.payment_id, count(*)::BIGINT, count(DISTINCT p)::BIGINT, max(p.loaded_at)
FROM payment_updates AS p
WHERE p.payment_amnt IS NOT NULL AND p.loaded_at > (SELECT max(loaded_at) FROM fct_payments)
GROUP BY p.payment_id
HAVING count(*) > 1
