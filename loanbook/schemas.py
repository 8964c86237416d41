"""Declared schemas of the raw tables as they land from the loan system.

Money, rates and utilization are doubles; ids and counts are 64-bit integers;
``loaded_at`` is the ingest time without a time zone.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


_LONG = T.LongType()
_DOUBLE = T.DoubleType()
_STRING = T.StringType()
_DATE = T.DateType()
_TS = T.TimestampNTZType()

# Column order of raw_loans: the loan system's export layout plus loaded_at.
RAW_LOANS = _struct([
    ("loan_id", _LONG), ("member_id", _LONG), ("loan_amnt", _DOUBLE), ("funded_amnt", _DOUBLE),
    ("funded_amnt_inv", _DOUBLE), ("term", _STRING), ("int_rate", _DOUBLE), ("installment", _DOUBLE),
    ("grade", _STRING), ("sub_grade", _STRING), ("emp_title", _STRING), ("emp_length", _STRING),
    ("home_ownership", _STRING), ("annual_inc", _DOUBLE), ("verification_status", _STRING),
    ("issue_d", _DATE), ("loan_status", _STRING), ("purpose", _STRING), ("title", _STRING),
    ("zip_code", _STRING), ("addr_state", _STRING), ("dti", _DOUBLE), ("delinq_2yrs", _LONG),
    ("earliest_cr_line", _DATE), ("open_acc", _LONG), ("pub_rec", _LONG), ("revol_bal", _DOUBLE),
    ("revol_util", _DOUBLE), ("total_acc", _LONG), ("total_pymnt", _DOUBLE), ("total_pymnt_inv", _DOUBLE),
    ("total_rec_prncp", _DOUBLE), ("total_rec_int", _DOUBLE), ("total_rec_late_fee", _DOUBLE),
    ("recoveries", _DOUBLE), ("collection_recovery_fee", _DOUBLE), ("last_pymnt_d", _DATE),
    ("last_pymnt_amnt", _DOUBLE), ("application_type", _STRING), ("loaded_at", _TS),
])

RAW_PAYMENTS = _struct([
    ("payment_id", _LONG), ("loan_id", _LONG), ("payment_date", _DATE), ("payment_amnt", _DOUBLE),
    ("principal_amnt", _DOUBLE), ("interest_amnt", _DOUBLE), ("late_fee_amnt", _DOUBLE),
    ("outstanding_balance", _DOUBLE), ("payment_status", _STRING), ("loaded_at", _TS),
])

RAW_CUSTOMERS = _struct([
    ("member_id", _LONG), ("emp_title", _STRING), ("emp_length", _STRING), ("home_ownership", _STRING),
    ("annual_inc", _DOUBLE), ("verification_status", _STRING), ("zip_code", _STRING),
    ("addr_state", _STRING), ("earliest_cr_line", _DATE), ("open_acc", _LONG), ("pub_rec", _LONG),
    ("revol_bal", _DOUBLE), ("revol_util", _DOUBLE), ("total_acc", _LONG),
    ("application_type", _STRING), ("loaded_at", _TS),
])

SCHEDULED_PAYMENTS = _struct([("loan_id", _LONG), ("due_date", _DATE), ("amount_due", _DOUBLE)])

CSV_LINES = _struct([("file_name", _STRING), ("line_number", _LONG), ("line", _STRING)])

# Delivered CSV files carry the raw tables' columns without loaded_at, in the same order.
LOAN_CSV_COLUMNS = [f.name for f in RAW_LOANS.fields if f.name != "loaded_at"]
PAYMENT_CSV_COLUMNS = [f.name for f in RAW_PAYMENTS.fields if f.name != "loaded_at"]

RAW_SCHEMAS = {
    "raw_loans": RAW_LOANS,
    "raw_payments": RAW_PAYMENTS,
    "raw_customers": RAW_CUSTOMERS,
    "loan_updates": RAW_LOANS,
    "payment_updates": RAW_PAYMENTS,
    "scheduled_payments": SCHEDULED_PAYMENTS,
    "loan_csv_lines": CSV_LINES,
    "payment_csv_lines": CSV_LINES,
}

# Key column of each raw table.
RAW_KEYS = {
    "raw_loans": "loan_id",
    "raw_payments": "payment_id",
    "raw_customers": "member_id",
    "loan_updates": "loan_id",
    "payment_updates": "payment_id",
}
