-- uses: payments_with_updates, stg_all=stg_payments(raw_payments->payments_with_updates), fct_all=fct_payments(stg_payments->stg_all)
-- Payment fact rebuilt over every payment row ever loaded, without merging.
SELECT * FROM fct_all
