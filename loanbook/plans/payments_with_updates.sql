-- Every payment row ever loaded: the first load and all later payment records.
SELECT * FROM raw_payments
UNION ALL
SELECT * FROM payment_updates
