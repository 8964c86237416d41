-- uses: stg_loans, fct_loan_originations
-- States ranked by default rate.
WITH s AS (SELECT state, count(*)::BIGINT AS loans, count_if(is_default)::BIGINT AS defaults,
                  count_if(is_default)::DOUBLE / count(*) AS default_rate,
                  sum(loan_amount) AS total_exposure, sum(loss_amount) AS total_losses
           FROM fct_loan_originations GROUP BY state)
SELECT state, loans, defaults, default_rate, total_exposure, total_losses,
       rank() OVER (ORDER BY default_rate DESC)::BIGINT AS risk_rank
FROM s
