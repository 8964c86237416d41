-- uses: stg_loans, fct_loan_originations
-- Monthly origination cohorts by grade and purpose with growth over the previous row.
WITH cohorts AS (
    SELECT strftime(issue_date, '%Y-%m') AS origination_month,
           year(issue_date)::BIGINT AS origination_year,
           quarter(issue_date)::BIGINT AS origination_quarter,
           grade, loan_purpose,
           count(*)::BIGINT AS loans_originated,
           sum(loan_amount) AS total_originated_volume,
           avg(loan_amount) AS avg_loan_size,
           avg(interest_rate) AS avg_interest_rate,
           avg(debt_to_income) AS avg_dti,
           sum(total_payment) AS total_collections,
           sum(total_principal_received) AS total_principal_collected,
           sum(total_interest_received) AS total_interest_collected,
           sum(net_revenue) AS total_net_revenue,
           count_if(is_default)::BIGINT AS total_defaults,
           sum(loss_amount) AS total_losses
    FROM fct_loan_originations GROUP BY ALL
)
SELECT origination_month, origination_year, origination_quarter, grade, loan_purpose, loans_originated,
       total_originated_volume, avg_loan_size, avg_interest_rate, avg_dti, total_collections,
       total_principal_collected, total_interest_collected, total_net_revenue, total_defaults,
       total_defaults::DOUBLE / nullif(loans_originated, 0) AS default_rate,
       total_losses,
       (total_net_revenue - total_losses) / nullif(total_originated_volume, 0) AS net_yield,
       lag(loans_originated) OVER w AS prev_month_loans,
       (loans_originated - lag(loans_originated) OVER w)::DOUBLE / nullif(lag(loans_originated) OVER w, 0)
           AS mom_growth_rate
FROM cohorts
WINDOW w AS (ORDER BY origination_month ASC NULLS LAST, grade ASC NULLS LAST, loan_purpose ASC NULLS LAST)
ORDER BY origination_month DESC NULLS FIRST
