-- uses: stg_loans, stg_customers, dim_borrowers
-- Borrowers and borrowing per risk segment and income tier.
SELECT risk_segment, income_tier, count(*)::BIGINT AS borrower_rows,
       count(DISTINCT member_id)::BIGINT AS distinct_members,
       count_if(total_loans > 0)::BIGINT AS borrowers_with_loans,
       sum(total_borrowed) AS total_borrowed, sum(estimated_lifetime_interest) AS estimated_lifetime_interest
FROM dim_borrowers GROUP BY risk_segment, income_tier
