-- uses: stg_payments, stg_loans, fct_loan_originations
-- Late and missed payment shares by the grade of the paid loan.
SELECT l.grade, count(*)::BIGINT AS payments,
       count_if(p.payment_classification = 'LATE')::BIGINT AS late,
       count_if(p.payment_classification = 'MISSED')::BIGINT AS missed,
       count_if(p.payment_classification = 'LATE')::DOUBLE / count(*) AS late_rate,
       count_if(p.payment_classification = 'MISSED')::DOUBLE / count(*) AS missed_rate
FROM stg_payments p JOIN fct_loan_originations l ON p.loan_id = l.loan_id
GROUP BY l.grade
