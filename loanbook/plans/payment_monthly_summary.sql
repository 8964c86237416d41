-- uses: stg_payments
-- Monthly payment volume by classification.
SELECT strftime(payment_date, '%Y-%m') AS payment_month, payment_classification, count(*)::BIGINT AS payments,
       sum(payment_amount) AS amount, sum(late_fee_amount) AS late_fees,
       count(DISTINCT loan_id)::BIGINT AS loans
FROM stg_payments GROUP BY ALL
