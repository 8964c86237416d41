-- uses: stg_loans, fct_loan_originations, upd_fct=fct_loan_originations(stg_loans->stg_loan_updates)
-- Log of loan_updates replayed as daily incremental runs: per load day, rows, keys applied, inserted and replaced.
WITH days AS (
    SELECT CAST(loaded_at AS DATE) AS batch_date, count(*)::BIGINT AS source_rows
    FROM loan_updates WHERE loaded_at IS NOT NULL GROUP BY 1
),
counted AS (
    SELECT loan_id, CAST(loaded_at AS DATE) AS d FROM upd_fct
    WHERE loaded_at > (SELECT max(loaded_at) FROM fct_loan_originations)
),
applied AS (SELECT d, count(DISTINCT loan_id)::BIGINT AS applied FROM counted GROUP BY d),
firsts AS (SELECT loan_id, min(d) AS d FROM counted GROUP BY loan_id),
inserted AS (
    SELECT d, count(*)::BIGINT AS inserted FROM firsts
    WHERE loan_id NOT IN (SELECT loan_id FROM fct_loan_originations WHERE loan_id IS NOT NULL) GROUP BY d
)
SELECT days.batch_date, days.source_rows,
       coalesce(a.applied, 0)::BIGINT AS applied, coalesce(i.inserted, 0)::BIGINT AS inserted,
       (coalesce(a.applied, 0) - coalesce(i.inserted, 0))::BIGINT AS replaced
FROM days LEFT JOIN applied AS a ON a.d = days.batch_date LEFT JOIN inserted AS i ON i.d = days.batch_date
