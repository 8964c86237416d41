"""Staging: row-wise cleaning of the three raw tables.

Each function is a projection plus one filter, so Spark fuses it into the scan's
code-generated stage and pushes the filter into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions import rules as R
from loanbook.functions.text import title_case

STG_LOANS_COLUMNS = [
    "loan_id", "member_id", "loan_amnt", "funded_amnt", "funded_amnt_inv", "term_months", "int_rate",
    "installment", "grade", "sub_grade", "emp_length_years", "home_ownership", "annual_inc",
    "verification_status", "issue_date", "loan_status_category", "loan_status_raw", "loan_purpose",
    "zip_code", "addr_state", "dti", "delinq_2yrs", "earliest_cr_line", "open_acc", "pub_rec",
    "revol_bal", "revol_util", "total_acc", "total_pymnt", "total_rec_prncp", "total_rec_int",
    "total_rec_late_fee", "recoveries", "collection_recovery_fee", "last_payment_date",
    "last_payment_amount", "application_type", "loaded_at",
]


def valid_loans(raw_loans: DataFrame) -> DataFrame:
    """Raw loans with a positive amount; all others are left out of staging."""
    return raw_loans.where(F.col("loan_amnt") > 0)


def stg_loans(raw_loans: DataFrame, strict: bool = True) -> DataFrame:
    """Loans with a positive amount; term and employment length parsed, status classified.

    ``strict`` makes unparseable term or employment-length text fail the job;
    with ``strict=False`` such text becomes NULL.
    """
    c = F.col
    return valid_loans(raw_loans).select(
        "loan_id", "member_id", "loan_amnt", "funded_amnt", "funded_amnt_inv",
        R.term_months("term", strict).alias("term_months"),
        "int_rate", "installment", "grade", "sub_grade",
        R.emp_length_years("emp_length", strict).alias("emp_length_years"),
        R.normalize_code("home_ownership").alias("home_ownership"),
        "annual_inc",
        R.normalize_code("verification_status").alias("verification_status"),
        c("issue_d").alias("issue_date"),
        R.loan_status_category("loan_status").alias("loan_status_category"),
        c("loan_status").alias("loan_status_raw"),
        F.lower(R.trim_spaces("purpose")).alias("loan_purpose"),
        "zip_code", "addr_state", "dti", "delinq_2yrs", "earliest_cr_line", "open_acc", "pub_rec",
        "revol_bal", "revol_util", "total_acc", "total_pymnt", "total_rec_prncp", "total_rec_int",
        "total_rec_late_fee", "recoveries", "collection_recovery_fee",
        c("last_pymnt_d").alias("last_payment_date"),
        c("last_pymnt_amnt").alias("last_payment_amount"),
        R.normalize_code("application_type").alias("application_type"),
        "loaded_at",
    )


STG_PAYMENTS_COLUMNS = [
    "payment_id", "loan_id", "payment_date", "payment_amount", "principal_amount", "interest_amount",
    "late_fee_amount", "outstanding_balance", "payment_classification", "payment_status", "loaded_at",
]


def valid_payments(raw_payments: DataFrame) -> DataFrame:
    """Raw payments with an amount; all others are left out of staging."""
    return raw_payments.where(F.col("payment_amnt").isNotNull())


def stg_payments(raw_payments: DataFrame) -> DataFrame:
    """Payments with an amount (zero and negative kept), classified LATE, MISSED or ON_TIME."""
    c = F.col
    return valid_payments(raw_payments).select(
        "payment_id", "loan_id", "payment_date",
        c("payment_amnt").alias("payment_amount"),
        c("principal_amnt").alias("principal_amount"),
        c("interest_amnt").alias("interest_amount"),
        c("late_fee_amnt").alias("late_fee_amount"),
        "outstanding_balance",
        R.payment_classification("late_fee_amnt", "payment_amnt").alias("payment_classification"),
        R.normalize_code("payment_status").alias("payment_status"),
        "loaded_at",
    )


STG_CUSTOMERS_COLUMNS = [
    "member_id", "employment_title", "emp_length_years", "home_ownership", "annual_income", "income_tier",
    "verification_status", "zip_code", "state", "credit_history_start_date", "open_accounts",
    "public_records", "revolving_balance", "revolving_utilization", "total_accounts", "application_type",
    "loaded_at",
]


def stg_customers(raw_customers: DataFrame, strict: bool = True) -> DataFrame:
    """Customers with a member id; repeated ids and repeated rows are kept."""
    c = F.col
    return raw_customers.where(c("member_id").isNotNull()).select(
        "member_id",
        title_case(R.trim_spaces("emp_title")).alias("employment_title"),
        R.emp_length_years("emp_length", strict).alias("emp_length_years"),
        R.normalize_code("home_ownership").alias("home_ownership"),
        c("annual_inc").alias("annual_income"),
        R.income_tier("annual_inc").alias("income_tier"),
        R.normalize_code("verification_status").alias("verification_status"),
        "zip_code",
        c("addr_state").alias("state"),
        c("earliest_cr_line").alias("credit_history_start_date"),
        c("open_acc").alias("open_accounts"),
        c("pub_rec").alias("public_records"),
        c("revol_bal").alias("revolving_balance"),
        c("revol_util").alias("revolving_utilization"),
        c("total_acc").alias("total_accounts"),
        R.normalize_code("application_type").alias("application_type"),
        "loaded_at",
    )
