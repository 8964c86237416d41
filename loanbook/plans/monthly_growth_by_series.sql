-- uses: stg_loans, fct_loan_originations
-- Month-over-month originations per grade and purpose series against the previous calendar month.
WITH m AS (SELECT grade, loan_purpose, date_trunc('month', issue_date) AS month_start, count(*)::BIGINT AS n
           FROM fct_loan_originations WHERE issue_date IS NOT NULL GROUP BY ALL)
SELECT a.grade, a.loan_purpose, strftime(a.month_start, '%Y-%m') AS origination_month,
       a.n AS loans_originated, b.n AS prev_month_loans,
       (a.n - b.n)::DOUBLE / nullif(b.n, 0) AS mom_growth_rate
FROM m a LEFT JOIN m b
  ON a.grade IS NOT DISTINCT FROM b.grade AND a.loan_purpose IS NOT DISTINCT FROM b.loan_purpose
 AND b.month_start = a.month_start - INTERVAL 1 MONTH
