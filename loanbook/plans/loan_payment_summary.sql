-- uses: stg_payments
-- Per-loan payment behaviour.
SELECT loan_id, count(*)::BIGINT AS payments,
       count_if(payment_classification = 'ON_TIME')::BIGINT AS on_time,
       count_if(payment_classification = 'LATE')::BIGINT AS late,
       count_if(payment_classification = 'MISSED')::BIGINT AS missed,
       sum(payment_amount) AS total_paid, sum(late_fee_amount) AS total_late_fees,
       min(payment_date) AS first_payment_date, max(payment_date) AS last_payment_date
FROM stg_payments WHERE loan_id IS NOT NULL GROUP BY loan_id
