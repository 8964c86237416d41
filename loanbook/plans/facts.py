"""Facts: one row per clean loan and per clean payment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions import rules as R
from loanbook.plans.staging import STG_PAYMENTS_COLUMNS

FCT_LOAN_COLUMNS = [
    "loan_id", "member_id", "issue_date", "loan_amount", "funded_amount", "investor_funded_amount",
    "term_months", "interest_rate", "installment", "grade", "sub_grade", "loan_purpose",
    "loan_status_category", "loan_status_raw", "home_ownership", "annual_income", "debt_to_income",
    "state", "zip_code", "total_payment", "total_principal_received", "total_interest_received",
    "total_late_fees", "recoveries", "collection_recovery_fee", "net_revenue", "loss_amount",
    "is_default", "last_payment_date", "last_payment_amount", "loaded_at",
]

FCT_PAYMENT_COLUMNS = list(STG_PAYMENTS_COLUMNS)


def fct_loan_originations(stg_loans: DataFrame) -> DataFrame:
    """Loan fact with net revenue, loss and a default flag."""
    c = F.col
    return stg_loans.select(
        "loan_id", "member_id", "issue_date",
        c("loan_amnt").alias("loan_amount"),
        c("funded_amnt").alias("funded_amount"),
        c("funded_amnt_inv").alias("investor_funded_amount"),
        "term_months",
        c("int_rate").alias("interest_rate"),
        "installment", "grade", "sub_grade", "loan_purpose", "loan_status_category", "loan_status_raw",
        "home_ownership",
        c("annual_inc").alias("annual_income"),
        c("dti").alias("debt_to_income"),
        c("addr_state").alias("state"),
        "zip_code",
        c("total_pymnt").alias("total_payment"),
        c("total_rec_prncp").alias("total_principal_received"),
        c("total_rec_int").alias("total_interest_received"),
        c("total_rec_late_fee").alias("total_late_fees"),
        "recoveries", "collection_recovery_fee",
        R.net_revenue("total_rec_int", "total_rec_late_fee", "recoveries",
                      "collection_recovery_fee").alias("net_revenue"),
        R.loss_amount("loan_status_category", "loan_amnt", "total_pymnt").alias("loss_amount"),
        R.is_default("loan_status_category").alias("is_default"),
        "last_payment_date", "last_payment_amount", "loaded_at",
    )


def fct_payments(stg_payments: DataFrame) -> DataFrame:
    """Payment fact: the staged payments, column for column."""
    return stg_payments.select(*FCT_PAYMENT_COLUMNS)
