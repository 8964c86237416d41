-- Raw statuses outside the seven known ones.
SELECT loan_status, count(*)::BIGINT AS loans, count_if(loan_amnt > 0)::BIGINT AS positive_amount_loans
FROM raw_loans
WHERE loan_status IS NOT NULL
  AND loan_status NOT IN ('Fully Paid', 'Current', 'In Grace Period', 'Late (16-30 days)', 'Late (31-120 days)',
                          'Default', 'Charged Off')
GROUP BY loan_status
