-- uses: stg_loans, fct_loan_originations
-- Purpose penetration among each region's distinct borrowers.
WITH l AS (SELECT {region:state} AS region, loan_purpose, member_id FROM fct_loan_originations),
     p AS (SELECT region, loan_purpose, count(DISTINCT member_id)::BIGINT AS purpose_borrowers
           FROM l GROUP BY region, loan_purpose),
     r AS (SELECT region, count(DISTINCT member_id)::BIGINT AS region_borrowers FROM l GROUP BY region)
SELECT p.region, p.loan_purpose, p.purpose_borrowers, r.region_borrowers,
       p.purpose_borrowers::DOUBLE / nullif(r.region_borrowers, 0) AS penetration
FROM p JOIN r ON p.region = r.region
