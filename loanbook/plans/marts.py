"""Marts: default risk, product penetration, portfolio performance and segmentation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions import rules as R
from loanbook.operators.pairing import pair_partials, sum_and_count, weighted_mean, weighted_sum

AT_RISK_CATEGORIES = ["WATCH", "DELINQUENT"]


def _at_risk(loans_category: str = "loan_status_category") -> Column:
    return F.col(loans_category).isin(*AT_RISK_CATEGORIES)


def mart_default_analysis(loans: DataFrame, borrowers: DataFrame) -> DataFrame:
    """Default risk per cohort of grade, sub-grade, borrower segment, ownership, purpose and state.

    ``loans`` is the loan fact and ``borrowers`` the borrower dimension; every
    loan pairs with every borrower row of its member (once with NULLs if none).
    """
    loan_keys = ["grade", "sub_grade", "loan_purpose", "state"]
    borrower_keys = ["income_tier", "risk_segment", "home_ownership"]
    is_def = F.col("is_default")
    partials = {
        "n": F.count(F.lit(1)),
        **sum_and_count("amount", F.col("loan_amount")),
        **sum_and_count("rate", F.col("interest_rate")),
        **sum_and_count("dti", F.col("debt_to_income")),
        "defaults": F.count_if(is_def),
        "loss_sum": F.sum("loss_amount"),
        **sum_and_count("lgd", F.when(is_def, F.col("loss_amount"))),
        "recoveries_sum": F.sum("recoveries"),
        "at_risk_amount": F.sum(F.when(_at_risk(), F.col("loan_amount")).otherwise(F.lit(0.0))),
        "at_risk_n": F.count_if(_at_risk()),
    }
    pairs = pair_partials(loans.select("member_id", *loan_keys, "loan_amount", "interest_rate", "debt_to_income",
                                       "is_default", "loss_amount", "recoveries", "loan_status_category"),
                          borrowers.select("member_id", *borrower_keys), loan_keys, borrower_keys, partials)
    cohorts = pairs.groupBy("grade", "sub_grade", "income_tier", "risk_segment", "home_ownership",
                            "loan_purpose", "state").agg(
        weighted_sum("n").alias("total_loans"),
        weighted_sum("amount_sum").alias("total_exposure"),
        weighted_mean("amount_sum", "amount_n").alias("avg_loan_amount"),
        weighted_mean("rate_sum", "rate_n").alias("avg_interest_rate"),
        weighted_mean("dti_sum", "dti_n").alias("avg_dti"),
        weighted_sum("defaults").alias("defaults"),
        weighted_sum("loss_sum").alias("total_loss"),
        weighted_mean("lgd_sum", "lgd_n").alias("avg_loss_given_default"),
        weighted_sum("recoveries_sum").alias("total_recoveries"),
        weighted_sum("at_risk_amount").alias("at_risk_exposure"),
        weighted_sum("at_risk_n").alias("at_risk_count"),
    )
    return cohorts.select(
        "grade", "sub_grade", "income_tier", "risk_segment", "home_ownership", "loan_purpose", "state",
        "total_loans", "total_exposure", "avg_loan_amount", "avg_interest_rate", "avg_dti", "defaults",
        R.safe_ratio("defaults", "total_loans").alias("default_rate"),
        "total_loss", "avg_loss_given_default", "total_recoveries",
        R.safe_ratio("total_recoveries", "total_loss").alias("recovery_rate"),
        "at_risk_exposure", "at_risk_count",
        R.risk_alert_level(R.safe_ratio("defaults", "total_loans"), "total_exposure").alias("risk_alert_level"),
    )


PENETRATION_KEYS = ["grade", "loan_purpose", "term_months", "income_tier", "risk_segment", "state"]


def product_cells(loans: DataFrame, borrowers: DataFrame) -> DataFrame:
    """Per product and segment cell: pair counts, distinct borrowers, volume, revenue, defaults, losses."""
    loan_keys = ["grade", "loan_purpose", "term_months", "state"]
    borrower_keys = ["income_tier", "risk_segment"]
    partials = {
        "n": F.count(F.lit(1)),
        **sum_and_count("amount", F.col("loan_amount")),
        **sum_and_count("rate", F.col("interest_rate")),
        **sum_and_count("revenue", F.col("net_revenue")),
        "defaults": F.count_if(F.col("is_default")),
        "loss_sum": F.sum("loss_amount"),
    }
    pairs = pair_partials(loans.select("member_id", *loan_keys, "loan_amount", "interest_rate", "net_revenue",
                                       "is_default", "loss_amount"),
                          borrowers.select("member_id", *borrower_keys), loan_keys, borrower_keys, partials)
    return pairs.groupBy(*PENETRATION_KEYS).agg(
        weighted_sum("n").alias("total_loans"),
        F.count_distinct("member_id").alias("unique_borrowers"),
        weighted_sum("amount_sum").alias("total_volume"),
        weighted_mean("amount_sum", "amount_n").alias("avg_loan_size"),
        weighted_mean("rate_sum", "rate_n").alias("avg_interest_rate"),
        weighted_sum("revenue_sum").alias("total_net_revenue"),
        weighted_mean("revenue_sum", "revenue_n").alias("avg_revenue_per_loan"),
        weighted_sum("defaults").alias("default_count"),
        weighted_sum("loss_sum").alias("total_losses"),
    )


def mart_product_penetration(loans: DataFrame, borrowers: DataFrame) -> DataFrame:
    """Penetration and profitability per product and segment cell, ranked within (income tier, state).

    Both windows partition by (income_tier, state) over the aggregated cells and
    share one exchange.
    """
    cells = product_cells(loans, borrowers)
    segment = Window.partitionBy("income_tier", "state")
    net_profit = F.col("total_net_revenue") - F.col("total_losses")
    return cells.select(
        *PENETRATION_KEYS, "total_loans", "unique_borrowers", "total_volume", "avg_loan_size",
        R.safe_ratio("unique_borrowers", F.sum("unique_borrowers").over(segment)).alias("product_penetration_rate"),
        "avg_interest_rate", "total_net_revenue", "avg_revenue_per_loan", "default_count",
        R.safe_ratio("default_count", "total_loans").alias("default_rate"),
        "total_losses",
        net_profit.alias("net_profit"),
        F.rank().over(segment.orderBy(net_profit.desc_nulls_first())).cast("long").alias("profitability_rank"),
    )


def monthly_cohorts(loans: DataFrame) -> DataFrame:
    """Loans aggregated by origination month, grade and purpose."""
    month = R.year_month("issue_date")
    return (loans.groupBy(month.alias("origination_month"),
                          F.year("issue_date").cast("long").alias("origination_year"),
                          F.quarter("issue_date").cast("long").alias("origination_quarter"),
                          "grade", "loan_purpose")
            .agg(F.count(F.lit(1)).alias("loans_originated"),
                 F.sum("loan_amount").alias("total_originated_volume"),
                 F.avg("loan_amount").alias("avg_loan_size"),
                 F.avg("interest_rate").alias("avg_interest_rate"),
                 F.avg("debt_to_income").alias("avg_dti"),
                 F.sum("total_payment").alias("total_collections"),
                 F.sum("total_principal_received").alias("total_principal_collected"),
                 F.sum("total_interest_received").alias("total_interest_collected"),
                 F.sum("net_revenue").alias("total_net_revenue"),
                 F.count_if("is_default").alias("total_defaults"),
                 F.sum("loss_amount").alias("total_losses")))


def mart_portfolio_performance(loans: DataFrame) -> DataFrame:
    """Monthly origination cohorts by grade and purpose, newest month first.

    ``prev_month_loans`` is the previous row's count over the whole table in
    (month, grade, purpose) order, not a per-series lag; ``monthly_growth``
    gives the per-series figure. The ordered window runs over the aggregated
    cohorts, whose number is bounded by calendar months x grades x purposes.
    """
    cohorts = monthly_cohorts(loans)
    ordered = Window.orderBy(F.col("origination_month").asc_nulls_last(), F.col("grade").asc_nulls_last(),
                             F.col("loan_purpose").asc_nulls_last())
    prev = F.lag("loans_originated").over(ordered)
    net = F.col("total_net_revenue") - F.col("total_losses")
    return (cohorts.select(
        "origination_month", "origination_year", "origination_quarter", "grade", "loan_purpose",
        "loans_originated", "total_originated_volume", "avg_loan_size", "avg_interest_rate", "avg_dti",
        "total_collections", "total_principal_collected", "total_interest_collected", "total_net_revenue",
        "total_defaults",
        R.safe_ratio("total_defaults", "loans_originated").alias("default_rate"),
        "total_losses",
        R.safe_ratio(net, "total_originated_volume").alias("net_yield"),
        prev.alias("prev_month_loans"),
        R.safe_ratio(F.col("loans_originated") - prev, prev).alias("mom_growth_rate"),
    ).orderBy(F.col("origination_month").desc_nulls_first()))


SEGMENT_BORROWER_KEYS = ["member_id", "income_tier", "risk_segment", "home_ownership", "state", "annual_income",
                         "emp_length_years", "total_loans", "total_borrowed", "estimated_lifetime_interest",
                         "default_count"]


def member_loan_profile(loans: DataFrame) -> DataFrame:
    """Per member: distinct purposes and grades, last issue date, revenue, rate and DTI partials, defaults.

    Two steps keep every task bounded: first per (member, purpose, grade), which
    spreads a member with many loans over its purpose-grade cells and combines
    map-side; then per member over at most purposes x grades rows.
    """
    cells = (loans.where(F.col("member_id").isNotNull())
             .groupBy("member_id", "loan_purpose", "grade")
             .agg(F.max("issue_date").alias("last_issue"),
                  F.sum("net_revenue").alias("revenue_sum"), F.count("net_revenue").alias("revenue_n"),
                  F.sum("interest_rate").alias("rate_sum"), F.count("interest_rate").alias("rate_n"),
                  F.sum("debt_to_income").alias("dti_sum"), F.count("debt_to_income").alias("dti_n"),
                  F.count_if("is_default").alias("defaults")))
    return cells.groupBy("member_id").agg(
        F.count_distinct("loan_purpose").alias("product_diversity"),
        F.count_distinct("grade").alias("grade_diversity"),
        F.max("last_issue").alias("last_issue"),
        F.sum("revenue_sum").alias("revenue_sum"), F.sum("revenue_n").alias("revenue_n"),
        F.sum("rate_sum").alias("rate_sum"), F.sum("rate_n").alias("rate_n"),
        F.sum("dti_sum").alias("dti_sum"), F.sum("dti_n").alias("dti_n"),
        F.sum("defaults").alias("defaults"),
    )


def mart_customer_segmentation(borrowers: DataFrame, loans: DataFrame, as_of: dt.date) -> DataFrame:
    """RFM scores, a sales action and a relationship-manager priority per borrower.

    Borrower rows that agree on the eleven profile columns merge into one row,
    and each of their loan pairs counts, so sums and default counts scale with
    the number of merged rows while means and distinct counts do not.
    """
    people = borrowers.groupBy(*SEGMENT_BORROWER_KEYS).agg(F.count(F.lit(1)).alias("_rows"))
    profile = member_loan_profile(loans)
    joined = people.join(profile, "member_id", "left")
    rows = F.col("_rows")
    zero = F.lit(0).cast("long")
    revenue = F.col("revenue_sum") * rows
    defaults = F.coalesce(F.col("defaults") * rows, zero)
    days = F.datediff(F.lit(as_of), F.col("last_issue")).cast("long")
    scored = joined.select(
        *SEGMENT_BORROWER_KEYS,
        F.coalesce("product_diversity", zero).alias("product_diversity"),
        F.coalesce("grade_diversity", zero).alias("grade_diversity"),
        days.alias("days_since_last_loan"),
        revenue.alias("total_revenue_generated"),
        R.safe_ratio("revenue_sum", "revenue_n").alias("avg_revenue_per_loan"),
        R.safe_ratio("rate_sum", "rate_n").alias("avg_rate_accepted"),
        R.safe_ratio("dti_sum", "dti_n").alias("avg_dti"),
        defaults.alias("lifetime_defaults"),
    )
    r, d = F.col("total_revenue_generated"), F.col("lifetime_defaults")
    return scored.select(
        "*",
        R.recency_score("days_since_last_loan").alias("recency_score"),
        R.frequency_score("total_loans").alias("frequency_score"),
        R.monetary_score(r).alias("monetary_score"),
        R.sales_action(r, d, "product_diversity", "days_since_last_loan").alias("sales_action"),
        R.rm_priority(r, d).alias("rm_priority"),
    )


def approx_distinct(col: str) -> Column:
    """Distinct non-NULL values by a HyperLogLog sketch, which is exact for small groups."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(col, 14)), F.lit(0).cast("long"))


def product_penetration_approx(loans: DataFrame, borrowers: DataFrame) -> DataFrame:
    """Product penetration with approximate distinct borrowers.

    Same cells and pairing as the product-penetration mart; ``total_loans`` is
    exact. Distinct borrowers come from a sketch of a fixed size per cell.
    """
    loan_keys = ["grade", "loan_purpose", "term_months", "state"]
    borrower_keys = ["income_tier", "risk_segment"]
    pairs = pair_partials(loans.select("member_id", *loan_keys), borrowers.select("member_id", *borrower_keys),
                          loan_keys, borrower_keys, {"n": F.count(F.lit(1))})
    cells = pairs.groupBy(*PENETRATION_KEYS).agg(weighted_sum("n").alias("total_loans"),
                                                 approx_distinct("member_id").alias("approx_unique_borrowers"))
    segment = Window.partitionBy("income_tier", "state")
    return cells.select(*PENETRATION_KEYS, "total_loans", "approx_unique_borrowers",
                        R.safe_ratio("approx_unique_borrowers", F.sum("approx_unique_borrowers").over(segment))
                        .alias("approx_penetration_rate"))
