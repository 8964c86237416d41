-- uses: stg_loans
-- Product dimension: distinct grade, sub-grade, term and purpose with groupings.
SELECT md5(concat_ws('-', coalesce(grade, '_dbt_utils_surrogate_key_null_'),
                          coalesce(sub_grade, '_dbt_utils_surrogate_key_null_'),
                          coalesce(CAST(term_months AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
                          coalesce(loan_purpose, '_dbt_utils_surrogate_key_null_'))) AS product_key,
       grade, sub_grade, term_months, loan_purpose,
       CASE WHEN grade IN ('A', 'B') THEN 'PRIME' WHEN grade IN ('C', 'D') THEN 'NEAR_PRIME'
            WHEN grade IN ('E', 'F', 'G') THEN 'SUBPRIME' ELSE 'UNCLASSIFIED' END AS product_tier,
       CASE WHEN term_months = 36 THEN 'SHORT_TERM' WHEN term_months = 60 THEN 'LONG_TERM' ELSE 'OTHER' END
           AS term_category,
       CASE WHEN loan_purpose IN ('debt_consolidation', 'credit_card') THEN 'DEBT_MANAGEMENT'
            WHEN loan_purpose IN ('home_improvement', 'house', 'moving') THEN 'HOUSING'
            WHEN loan_purpose IN ('car', 'major_purchase') THEN 'ASSET_ACQUISITION'
            WHEN loan_purpose IN ('small_business') THEN 'BUSINESS'
            WHEN loan_purpose IN ('medical', 'wedding', 'vacation') THEN 'PERSONAL'
            WHEN loan_purpose IN ('educational') THEN 'EDUCATION' ELSE 'OTHER' END AS purpose_group
FROM (SELECT DISTINCT grade, sub_grade, term_months, loan_purpose FROM stg_loans WHERE grade IS NOT NULL)
