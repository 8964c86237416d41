"""Data checks on the raw and built tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions import rules as R
from loanbook.functions.times import ntz_literal
from loanbook.operators.quality import Check, check_non_negative, check_unique, failure_counts

RAW_KEY_COLUMNS = {"raw_loans": "loan_id", "raw_payments": "payment_id", "raw_customers": "member_id"}


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def raw_key_duplicates(tables: dict[str, DataFrame]) -> DataFrame:
    """Non-NULL key values held by two or more rows of each raw table."""
    return _union([
        check_unique(tables[name].select(key), key)
        .select(F.lit(name).alias("table_name"), F.col(key).alias("key_value"), "occurrences")
        for name, key in RAW_KEY_COLUMNS.items()])


def raw_key_nulls(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows without a key in each raw table; always one row per table."""
    return _union([
        tables[name].agg(F.count_if(F.col(key).isNull()).alias("null_rows"))
        .select(F.lit(name).alias("table_name"), F.lit(key).alias("key_column"), "null_rows",
                (F.col("null_rows") == 0).alias("passed"))
        for name, key in RAW_KEY_COLUMNS.items()])


def unmapped_loan_statuses(raw_loans: DataFrame) -> DataFrame:
    """Non-NULL raw statuses outside the known ones, which staging files under OTHER."""
    known = list(R.LOAN_STATUS_CATEGORIES)
    return (raw_loans.where(F.col("loan_status").isNotNull() & ~F.col("loan_status").isin(*known))
            .groupBy("loan_status")
            .agg(F.count(F.lit(1)).alias("loans"), F.count_if(F.col("loan_amnt") > 0).alias("positive_amount_loans")))


def negative_loan_amounts(raw_loans: DataFrame) -> DataFrame:
    """Raw loans with a negative amount (staging drops them)."""
    return check_non_negative(raw_loans, "loan_id", "loan_amnt")


def orphan_loans(stg_loans: DataFrame, stg_customers: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Clean loans whose member is missing or unknown to the customer table, with further columns to ``keep``."""
    members = stg_customers.select("member_id").distinct()
    loans = stg_loans.select("loan_id", "member_id", "loan_amnt", "issue_date", *keep)
    unknown = loans.where(F.col("member_id").isNotNull()).join(members, "member_id", "left_anti")
    missing = loans.where(F.col("member_id").isNull())
    return (missing.withColumn("reason", F.lit("NO_MEMBER"))
            .unionByName(unknown.withColumn("reason", F.lit("UNKNOWN_MEMBER")))
            .select("loan_id", "member_id", "loan_amnt", "issue_date", "reason", *keep))


def orphan_payments(stg_payments: DataFrame, raw_loans: DataFrame) -> DataFrame:
    """Clean payments whose loan id is NULL or not in the raw loan table.

    The anti join shuffles payments on ``loan_id``; a pooled loan holding a
    large share of payments is a skewed partition that adaptive execution
    splits. Such a loan exists in the raw table, so its rows are dropped.
    """
    payments = stg_payments.select("payment_id", "loan_id", "payment_date", "payment_amount")
    loan_ids = raw_loans.select("loan_id").where(F.col("loan_id").isNotNull())
    unknown = payments.where(F.col("loan_id").isNotNull()).join(loan_ids, "loan_id", "left_anti")
    return payments.where(F.col("loan_id").isNull()).unionByName(unknown.select(*payments.columns))


# The project's 23 data tests, by table.
QUALITY_CHECKS = {
    "raw_loans": [Check("unique", "raw_loans", "loan_id"), Check("not_null", "raw_loans", "loan_id")],
    "raw_payments": [Check("unique", "raw_payments", "payment_id"), Check("not_null", "raw_payments", "payment_id")],
    "raw_customers": [Check("unique", "raw_customers", "member_id"),
                      Check("not_null", "raw_customers", "member_id")],
    "stg_loans": [Check("unique", "stg_loans", "loan_id"), Check("not_null", "stg_loans", "loan_id"),
                  Check("accepted_values", "stg_loans", "loan_status_category", tuple(R.LOAN_STATUS_LABELS)),
                  Check("non_negative", "stg_loans", "loan_amnt")],
    "stg_payments": [Check("unique", "stg_payments", "payment_id"), Check("not_null", "stg_payments", "payment_id"),
                     Check("accepted_values", "stg_payments", "payment_classification",
                           tuple(R.PAYMENT_CLASSIFICATIONS))],
    "stg_customers": [Check("unique", "stg_customers", "member_id"),
                      Check("not_null", "stg_customers", "member_id"),
                      Check("accepted_values", "stg_customers", "income_tier", tuple(R.INCOME_TIERS))],
    "dim_borrowers": [Check("unique", "dim_borrowers", "member_id"), Check("not_null", "dim_borrowers", "member_id")],
    "dim_loan_products": [Check("unique", "dim_loan_products", "product_key"),
                          Check("not_null", "dim_loan_products", "product_key")],
    "fct_loan_originations": [Check("unique", "fct_loan_originations", "loan_id"),
                              Check("not_null", "fct_loan_originations", "loan_id"),
                              Check("not_null", "fct_loan_originations", "loan_amount")],
}


def quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Failures of every data test, one row per test, passing or not."""
    return _union([failure_counts(tables[name].select(*sorted({c.column for c in checks})), checks)
                   for name, checks in QUALITY_CHECKS.items()])


def source_freshness(tables: dict[str, DataFrame], now: dt.datetime, warn_after: dt.timedelta,
                     error_after: dt.timedelta) -> DataFrame:
    """Age of each raw table's newest load, graded pass, warn or error."""
    now_lit = ntz_literal(now)
    parts = []
    for name in RAW_KEY_COLUMNS:
        newest = tables[name].agg(F.max("loaded_at").alias("max_loaded_at"))
        # Neither time has a zone, so their difference has no clock changes.
        seconds = (now_lit - F.col("max_loaded_at")).cast("interval second").cast("bigint")
        parts.append(newest.select(
            F.lit(name).alias("table_name"), "max_loaded_at", seconds.alias("age_seconds")))
    out = _union(parts)
    age = F.col("age_seconds")
    return out.select("table_name", "max_loaded_at", "age_seconds",
                      F.when(F.col("max_loaded_at").isNull() | (age > int(error_after.total_seconds())), F.lit("error"))
                      .when(age > int(warn_after.total_seconds()), F.lit("warn"))
                      .otherwise(F.lit("pass")).alias("status"))
