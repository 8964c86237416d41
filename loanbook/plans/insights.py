"""Reports built on the facts, dimensions and marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions import rules as R
from loanbook.plans.marts import approx_distinct


def at_risk_loans(loans: DataFrame) -> DataFrame:
    """Loans in grace or delinquent, with unpaid principal, for collections."""
    return (loans.where(F.col("loan_status_category").isin("WATCH", "DELINQUENT"))
            .select("loan_id", "member_id", "grade", "loan_status_category", "loan_status_raw", "loan_amount",
                    (F.col("loan_amount") - F.col("total_principal_received")).alias("outstanding_principal"),
                    "last_payment_date"))


def risk_segment_summary(borrowers: DataFrame) -> DataFrame:
    """Borrower rows, distinct members and borrowing per risk segment and income tier."""
    return (borrowers.groupBy("risk_segment", "income_tier")
            .agg(F.count(F.lit(1)).alias("borrower_rows"),
                 F.count_distinct("member_id").alias("distinct_members"),
                 F.count_if(F.col("total_loans") > 0).alias("borrowers_with_loans"),
                 F.sum("total_borrowed").alias("total_borrowed"),
                 F.sum("estimated_lifetime_interest").alias("estimated_lifetime_interest")))


def _with_region(loans: DataFrame) -> DataFrame:
    return loans.withColumn("region", R.region("state"))


def regional_penetration(loans: DataFrame) -> DataFrame:
    """Share of each region's distinct borrowers who borrowed for each purpose."""
    regional = _with_region(loans).select("region", "loan_purpose", "member_id")
    by_purpose = (regional.groupBy("region", "loan_purpose")
                  .agg(F.count_distinct("member_id").alias("purpose_borrowers")))
    by_region = regional.groupBy("region").agg(F.count_distinct("member_id").alias("region_borrowers"))
    return (by_purpose.join(by_region, "region")
            .select("region", "loan_purpose", "purpose_borrowers", "region_borrowers",
                    R.safe_ratio("purpose_borrowers", "region_borrowers").alias("penetration")))


def default_by_dti_region(loans: DataFrame, threshold: float = 30.0) -> DataFrame:
    """Default rate by grade, debt-to-income band and region."""
    dti = F.col("debt_to_income")
    band = F.when(dti.isNull(), F.lit("UNKNOWN")).when(dti > threshold, F.lit("HIGH")).otherwise(F.lit("NORMAL"))
    return (_with_region(loans).groupBy("grade", band.alias("dti_band"), "region")
            .agg(F.count(F.lit(1)).alias("loans"), F.count_if("is_default").alias("defaults"),
                 F.sum("loss_amount").alias("total_loss"))
            .select("grade", "dti_band", "region", "loans", "defaults",
                    R.safe_ratio("defaults", "loans").alias("default_rate"), "total_loss"))


def single_product_cross_sell_targets(segments: DataFrame) -> DataFrame:
    """High-value cross-sell targets who have borrowed for one purpose only."""
    return (segments.where((F.col("sales_action") == "HIGH_VALUE_CROSS_SELL") & (F.col("product_diversity") == 1))
            .select("member_id", "income_tier", "state", "total_loans", "total_revenue_generated", "rm_priority"))


def monthly_growth_by_series(loans: DataFrame) -> DataFrame:
    """Month-over-month originations per (grade, purpose) series against the previous calendar month.

    The previous month is found with an equi-join on (series, month - 1), so
    gaps are not bridged and no window has to hold a whole series.
    """
    month_start = F.trunc("issue_date", "month")
    counts = (loans.where(F.col("issue_date").isNotNull())
              .groupBy("grade", "loan_purpose", month_start.alias("month_start"))
              .agg(F.count(F.lit(1)).alias("loans_originated")))
    previous = counts.select(F.col("grade").alias("p_grade"), F.col("loan_purpose").alias("p_purpose"),
                             F.add_months("month_start", 1).alias("p_next"),
                             F.col("loans_originated").alias("prev_month_loans"))
    cond = (counts["grade"].eqNullSafe(previous["p_grade"]) & counts["loan_purpose"].eqNullSafe(previous["p_purpose"])
            & (counts["month_start"] == previous["p_next"]))
    joined = counts.join(previous, cond, "left")
    return joined.select(
        "grade", "loan_purpose", R.year_month("month_start").alias("origination_month"), "loans_originated",
        "prev_month_loans",
        R.safe_ratio(F.col("loans_originated") - F.col("prev_month_loans"), "prev_month_loans").alias("mom_growth_rate"))


def top_product_per_segment(penetration: DataFrame) -> DataFrame:
    """Cells ranked first by profit within their income tier and state (ties kept)."""
    return penetration.where(F.col("profitability_rank") == 1)


def sales_action_summary(segments: DataFrame) -> DataFrame:
    """Customers and revenue per sales action and priority."""
    return (segments.groupBy("sales_action", "rm_priority")
            .agg(F.count(F.lit(1)).alias("customers"), F.count_distinct("member_id").alias("distinct_members"),
                 F.sum("total_revenue_generated").alias("total_revenue")))


def portfolio_totals(loans: DataFrame) -> DataFrame:
    """One-line portfolio headline across all clean loans."""
    totals = loans.agg(
        F.count(F.lit(1)).alias("loans"), F.count_distinct("member_id").alias("borrowers"),
        F.sum("loan_amount").alias("total_exposure"), F.sum("total_payment").alias("total_collections"),
        F.sum("net_revenue").alias("total_net_revenue"), F.count_if("is_default").alias("defaults"),
        F.sum("loss_amount").alias("total_losses"))
    return totals.select(
        "loans", "borrowers", "total_exposure", "total_collections", "total_net_revenue", "defaults",
        R.safe_ratio("defaults", "loans").alias("default_rate"), "total_losses",
        R.safe_ratio(F.col("total_net_revenue") - F.col("total_losses"), "total_exposure").alias("net_yield"))


def state_risk_ranking(loans: DataFrame) -> DataFrame:
    """States ranked by default rate; ties share a rank.

    The ranking window runs over one row per state value, a set bounded by
    the distinct state codes rather than by the number of loans.
    """
    per_state = (loans.groupBy("state")
                 .agg(F.count(F.lit(1)).alias("loans"), F.count_if("is_default").alias("defaults"),
                      F.sum("loan_amount").alias("total_exposure"), F.sum("loss_amount").alias("total_losses"))
                 .withColumn("default_rate", R.safe_ratio("defaults", "loans")))
    ranked = per_state.withColumn("risk_rank",
                                  F.rank().over(Window.orderBy(F.col("default_rate").desc_nulls_last())).cast("long"))
    return ranked.select("state", "loans", "defaults", "default_rate", "total_exposure", "total_losses", "risk_rank")


def loan_payment_summary(payments: DataFrame) -> DataFrame:
    """Per loan: on-time, late and missed payments, amounts, fees and dates.

    One loan may receive a large share of all payments (a pooled servicing
    loan); the aggregate combines map-side, so it reaches its reducer as one
    partial row per task.
    """
    cls = F.col("payment_classification")
    return (payments.where(F.col("loan_id").isNotNull()).groupBy("loan_id")
            .agg(F.count(F.lit(1)).alias("payments"),
                 F.count_if(cls == "ON_TIME").alias("on_time"), F.count_if(cls == "LATE").alias("late"),
                 F.count_if(cls == "MISSED").alias("missed"),
                 F.sum("payment_amount").alias("total_paid"), F.sum("late_fee_amount").alias("total_late_fees"),
                 F.min("payment_date").alias("first_payment_date"),
                 F.max("payment_date").alias("last_payment_date")))


def payment_monthly_summary(payments: DataFrame) -> DataFrame:
    """Monthly payment volume by classification."""
    return (payments.groupBy(R.year_month("payment_date").alias("payment_month"), "payment_classification")
            .agg(F.count(F.lit(1)).alias("payments"), F.sum("payment_amount").alias("amount"),
                 F.sum("late_fee_amount").alias("late_fees"), F.count_distinct("loan_id").alias("loans")))


def late_payment_rate_by_grade(payments: DataFrame, loans: DataFrame) -> DataFrame:
    """Share of payments that are late or missed, by the grade of the loan they pay.

    Payments are first counted per loan (map-side combined, so a pooled loan
    with a large share of payments costs one partial row per task), and only
    those per-loan counts are joined to the loans.
    """
    cls = F.col("payment_classification")
    per_loan = (payments.where(F.col("loan_id").isNotNull()).groupBy("loan_id")
                .agg(F.count(F.lit(1)).alias("n"), F.count_if(cls == "LATE").alias("late_n"),
                     F.count_if(cls == "MISSED").alias("missed_n")))
    matched = per_loan.join(loans.select("loan_id", "grade"), "loan_id")
    return (matched.groupBy("grade")
            .agg(F.sum("n").alias("payments"), F.sum("late_n").alias("late"), F.sum("missed_n").alias("missed"))
            .select("grade", "payments", "late", "missed", R.safe_ratio("late", "payments").alias("late_rate"),
                    R.safe_ratio("missed", "payments").alias("missed_rate")))


def borrowers_by_region_approx(loans: DataFrame) -> DataFrame:
    """Loans (exact) and approximate distinct borrowers per region and origination year."""
    keyed = _with_region(loans).select("region", F.year("issue_date").cast("long").alias("origination_year"), "member_id")
    return keyed.groupBy("region", "origination_year").agg(F.count(F.lit(1)).alias("loans"),
                                                           approx_distinct("member_id").alias("approx_borrowers"))


def payment_reversal_summary(payments: DataFrame, loans: DataFrame) -> DataFrame:
    """Reversed, returned and negative payments per loan grade and month.

    Payments are counted per loan and month before they meet their loan's
    grade, so a pooled loan costs a row per month. Payments without a known
    loan count under a null grade.
    """
    status, amount = F.col("payment_status"), F.col("payment_amount")
    failed = R.payment_failed(status, amount)
    counts = {"payments": F.count(F.lit(1)), "reversed": F.count_if(status == "REVERSED"), "returned": F.count_if(status == "RETURNED"),
              "negative": F.count_if(amount < 0), "failed": F.count_if(failed), "failed_amount": F.sum(F.when(failed, F.abs(amount)).otherwise(0.0))}
    per_loan = payments.groupBy("loan_id", R.year_month("payment_date").alias("payment_month")).agg(*[c.alias(name) for name, c in counts.items()])
    grades = loans.groupBy("loan_id").agg(F.max("grade").alias("grade"))
    return (per_loan.join(grades, "loan_id", "left").groupBy("grade", "payment_month").agg(*[F.sum(name).alias(name) for name in counts])
            .withColumn("failure_rate", R.safe_ratio("failed", "payments")))


def pooled_loan_payments(payments: DataFrame, loan_id: int) -> DataFrame:
    """Payments booked to one loan, per month and status."""
    return (payments.where(F.col("loan_id") == loan_id).groupBy(R.year_month("payment_date").alias("payment_month"), "payment_status")
            .agg(F.count(F.lit(1)).alias("payments"), F.sum("payment_amount").alias("amount")))


def quarterly_business_review(loans: DataFrame) -> DataFrame:
    """Lending, borrowers, revenue and defaults per quarter, product tier, purpose group and region, with all subtotals.

    Loans are first added up per member and cell, of which there are few even
    for a member with a large share of all loans. Only these sums are repeated
    for the subtotals, where 'ALL' stands for every value.
    """
    quarter = F.year("issue_date") * 4 + F.quarter("issue_date") - 1
    cells = {"product_tier": R.product_tier("grade"), "purpose_group": R.purpose_group("loan_purpose"), "region": R.region("state")}
    sums = {"loans": F.count(F.lit(1)), "volume": F.sum("loan_amount"), "net_revenue": F.sum("net_revenue"), "defaults": F.count_if("is_default")}
    per_member = (loans.where("issue_date is not null")
                  .groupBy("member_id", quarter.alias("quarter"), *[c.alias(name) for name, c in cells.items()])
                  .agg(*[c.alias(name) for name, c in sums.items()]))
    first = per_member.where("member_id is not null").groupBy("member_id").agg(F.min("quarter").alias("first_quarter"))
    known = per_member.join(first, "member_id", "left").withColumn("new", F.col("quarter") == F.col("first_quarter"))
    for name in cells:
        known = known.withColumn(name, F.explode(F.array(name, F.lit("ALL"))))
    added = [F.sum(name).alias(name) for name in sums]
    totals = (known.groupBy("quarter", *cells, "member_id", "new").agg(*added).groupBy("quarter", *cells)
              .agg(*added, F.count("member_id").alias("borrowers"), F.count_if("new").alias("new_borrowers")))
    year_before = F.max("volume").over(Window.partitionBy(*cells).orderBy("quarter").rangeBetween(-4, -4))
    named = F.concat(F.expr("quarter div 4").cast("string"), F.lit("-Q"), (F.col("quarter") % 4 + 1).cast("string"))
    return totals.select(named.alias("year_quarter"), *cells, "loans", "borrowers", "new_borrowers", "volume", "net_revenue",
                         R.safe_ratio("defaults", "loans").alias("default_rate"),
                         R.safe_ratio(F.col("volume") - year_before, year_before).alias("volume_growth"))
