-- uses: stg_loans, fct_loan_originations
-- One-line portfolio headline.
SELECT count(*)::BIGINT AS loans, count(DISTINCT member_id)::BIGINT AS borrowers,
       sum(loan_amount) AS total_exposure, sum(total_payment) AS total_collections,
       sum(net_revenue) AS total_net_revenue, count_if(is_default)::BIGINT AS defaults,
       count_if(is_default)::DOUBLE / nullif(count(*), 0) AS default_rate, sum(loss_amount) AS total_losses,
       (sum(net_revenue) - sum(loss_amount)) / nullif(sum(loan_amount), 0) AS net_yield
FROM fct_loan_originations
