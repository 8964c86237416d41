-- uses: stg_loans, stg_customers, fct_loan_originations, dim_borrowers, mart_customer_segmentation
-- Customers and revenue per sales action and priority.
SELECT sales_action, rm_priority, count(*)::BIGINT AS customers, count(DISTINCT member_id)::BIGINT AS distinct_members,
       sum(total_revenue_generated) AS total_revenue
FROM mart_customer_segmentation GROUP BY sales_action, rm_priority
