-- uses: stg_loans, stg_customers
-- Clean loans with a missing or unknown member.
SELECT loan_id, member_id, loan_amnt, issue_date,
       CASE WHEN member_id IS NULL THEN 'NO_MEMBER' ELSE 'UNKNOWN_MEMBER' END AS reason
FROM stg_loans
WHERE member_id IS NULL OR member_id NOT IN (SELECT member_id FROM stg_customers)
