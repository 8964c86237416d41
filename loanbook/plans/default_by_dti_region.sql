-- uses: stg_loans, fct_loan_originations
-- Default rate by grade, debt-to-income band (threshold 30) and region.
SELECT grade,
       CASE WHEN debt_to_income IS NULL THEN 'UNKNOWN' WHEN debt_to_income > 30 THEN 'HIGH' ELSE 'NORMAL' END
           AS dti_band,
       {region:state} AS region,
       count(*)::BIGINT AS loans, count_if(is_default)::BIGINT AS defaults,
       count_if(is_default)::DOUBLE / count(*) AS default_rate, sum(loss_amount) AS total_loss
FROM fct_loan_originations GROUP BY ALL
