-- uses: stg_loans, stg_customers, fct_loan_originations, dim_borrowers, mart_customer_segmentation
-- High-value cross-sell targets with a single loan purpose.
SELECT member_id, income_tier, state, total_loans, total_revenue_generated, rm_priority
FROM mart_customer_segmentation
WHERE sales_action = 'HIGH_VALUE_CROSS_SELL' AND product_diversity = 1
