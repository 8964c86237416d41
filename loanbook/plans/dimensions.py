"""Dimensions: borrowers, loan products, geography and the calendar."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.functions import rules as R
from loanbook.functions.keys import surrogate_key

DIM_BORROWER_COLUMNS = [
    "member_id", "employment_title", "emp_length_years", "home_ownership", "annual_income", "income_tier",
    "verification_status", "zip_code", "state", "credit_history_start_date", "open_accounts",
    "public_records", "revolving_balance", "revolving_utilization", "total_accounts", "application_type",
    "total_loans", "total_borrowed", "avg_interest_rate", "first_loan_date", "latest_loan_date",
    "default_count", "chargeoff_count", "performing_count", "risk_segment", "estimated_lifetime_interest",
]


def loan_history(stg_loans: DataFrame) -> DataFrame:
    """Per-member loan counts, amounts and dates over staged loans.

    Loans without a member are left out before the shuffle. The aggregate is
    combined map-side, so a member holding a large share of all loans still
    arrives at its reducer as one partial row per map task.
    """
    cat = F.col("loan_status_category")
    return (stg_loans.where(F.col("member_id").isNotNull())
            .groupBy("member_id")
            .agg(F.count(F.lit(1)).alias("total_loans"),
                 F.sum("loan_amnt").alias("total_borrowed"),
                 F.avg("int_rate").alias("avg_interest_rate"),
                 F.min("issue_date").alias("first_loan_date"),
                 F.max("issue_date").alias("latest_loan_date"),
                 F.count_if(cat == "DEFAULT").alias("default_count"),
                 F.count_if(cat == "CHARGED_OFF").alias("chargeoff_count"),
                 F.count_if(cat == "PERFORMING").alias("performing_count")))


def dim_borrowers(stg_customers: DataFrame, stg_loans: DataFrame) -> DataFrame:
    """Each staged customer row with its loan history and a rule-based risk segment."""
    history = loan_history(stg_loans)
    zero = F.lit(0).cast("long")
    joined = stg_customers.drop("loaded_at").join(history, "member_id", "left")
    return joined.select(
        *[c for c in DIM_BORROWER_COLUMNS[:16]],
        F.coalesce("total_loans", zero).alias("total_loans"),
        F.coalesce("total_borrowed", F.lit(0.0)).alias("total_borrowed"),
        "avg_interest_rate", "first_loan_date", "latest_loan_date",
        F.coalesce("default_count", zero).alias("default_count"),
        F.coalesce("chargeoff_count", zero).alias("chargeoff_count"),
        F.coalesce("performing_count", zero).alias("performing_count"),
        R.risk_segment(F.coalesce("default_count", zero), F.coalesce("chargeoff_count", zero),
                       F.coalesce("performing_count", zero), "public_records",
                       "revolving_utilization").alias("risk_segment"),
        R.estimated_lifetime_interest("total_borrowed", "avg_interest_rate").alias("estimated_lifetime_interest"),
    )


def dim_loan_products(stg_loans: DataFrame) -> DataFrame:
    """Each (grade, sub_grade, term_months, loan_purpose) seen on a loan with a grade."""
    keys = ["grade", "sub_grade", "term_months", "loan_purpose"]
    products = stg_loans.where(F.col("grade").isNotNull()).select(*keys).distinct()
    return products.select(
        surrogate_key(*keys).alias("product_key"), *keys,
        R.product_tier("grade").alias("product_tier"),
        R.term_category("term_months").alias("term_category"),
        R.purpose_group("loan_purpose").alias("purpose_group"),
    )


def dim_geography(stg_loans: DataFrame) -> DataFrame:
    """Each (state, zip prefix) seen on a loan with a state, and its region."""
    places = (stg_loans.where(F.col("addr_state").isNotNull())
              .select(F.col("addr_state").alias("state_code"), "zip_code").distinct())
    return places.select(surrogate_key("state_code", "zip_code").alias("geo_key"), "state_code", "zip_code",
                         R.region("state_code").alias("region"))


CALENDAR_START = dt.date(2007, 1, 1)
CALENDAR_END = dt.date(2025, 12, 31)


def dim_dates(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day in [start, end): calendar parts, ISO week and weekend flag."""
    days = (end - start).days
    d = F.col("date_key")
    spine = spark.range(0, days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date_key"))
    return spine.select(
        "date_key",
        F.year(d).cast("long").alias("year"),
        F.quarter(d).cast("long").alias("quarter"),
        F.month(d).cast("long").alias("month"),
        F.weekofyear(d).cast("long").alias("week_of_year"),
        R.day_of_week(d).alias("day_of_week"),
        R.year_month(d).alias("year_month"),
        F.concat(F.year(d).cast("string"), F.lit("-Q"), F.quarter(d).cast("string")).alias("year_quarter"),
        R.fiscal_quarter(d).alias("fiscal_quarter"),
        R.is_weekend(d).alias("is_weekend"),
    )
