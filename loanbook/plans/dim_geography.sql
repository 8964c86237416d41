-- uses: stg_loans
-- Geography dimension: distinct state and zip prefix with region.
SELECT md5(concat_ws('-', state_code, coalesce(zip_code, '_dbt_utils_surrogate_key_null_'))) AS geo_key,
       state_code, zip_code, {region:state_code} AS region
FROM (SELECT DISTINCT addr_state AS state_code, zip_code FROM stg_loans WHERE addr_state IS NOT NULL)
