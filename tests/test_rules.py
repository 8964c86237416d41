"""Business rules at their boundaries, on made-up values worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.errors import PySparkException

from loanbook.functions import rules as R
from loanbook.functions.keys import surrogate_key
from loanbook.functions.text import title_case


def one_column(spark, values, dtype):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def apply(spark, values, dtype, rule):
    df = one_column(spark, values, dtype)
    return [r[0] for r in df.select(rule(F.col("x"))).collect()]


def test_term_and_employment_length(spark):
    assert apply(spark, [" 36 months", "60 months", None], "string", R.term_months) == [36, 60, None]
    assert apply(spark, ["< 1 year", "1 year", "10+ years", "7 years", None], "string",
                 R.emp_length_years) == [0, 1, 10, 7, None]
    assert apply(spark, ["n/a"], "string", lambda c: R.emp_length_years(c, strict=False)) == [None]
    with pytest.raises(PySparkException):
        apply(spark, ["n/a"], "string", R.emp_length_years)


def test_status_matching_is_exact(spark):
    got = apply(spark, ["Fully Paid", "Current", "In Grace Period", "Late (16-30 days)", "Late (31-120 days)",
                        "Default", "Charged Off", "charged off", " Current", None], "string", R.loan_status_category)
    assert got == ["PERFORMING", "PERFORMING", "WATCH", "DELINQUENT", "DELINQUENT", "DEFAULT", "CHARGED_OFF",
                   "OTHER", "OTHER", "OTHER"]


def test_payment_classification_branch_order(spark):
    df = spark.createDataFrame([(15.0, 0.0), (0.0, 0.0), (None, 0.0), (0.0, -20.0), (None, 100.0)],
                               "fee double, amount double")
    got = [r[0] for r in df.select(R.payment_classification("fee", "amount")).collect()]
    assert got == ["LATE", "MISSED", "MISSED", "ON_TIME", "ON_TIME"]


def test_income_tier_boundaries(spark):
    got = apply(spark, [29999.99, 30000.0, 59999.0, 60000.0, 100000.0, 199999.0, 200000.0, None, 0.0], "double",
                R.income_tier)
    assert got == ["LOW", "LOWER_MIDDLE", "LOWER_MIDDLE", "UPPER_MIDDLE", "HIGH", "HIGH", "ULTRA_HIGH", "UNKNOWN",
                   "LOW"]


def test_risk_segment_order(spark):
    df = spark.createDataFrame([
        (1, 0, 5, 0, 10.0),      # any default: high risk
        (0, 0, 1, 1, 10.0),      # a public record: medium
        (0, 0, 1, 0, 80.5),      # utilization over 80: medium
        (0, 0, 1, 0, 30.0),      # low utilization and performing: low
        (0, 0, 0, 0, 30.0),      # nothing performing: unscored
        (None, None, None, 0, None),
    ], "d long, c long, p long, rec long, util double")
    got = [r[0] for r in df.select(R.risk_segment("d", "c", "p", "rec", "util")).collect()]
    assert got == ["HIGH_RISK", "MEDIUM_RISK", "MEDIUM_RISK", "LOW_RISK", "UNSCORED", "UNSCORED"]


def test_product_groupings(spark):
    assert apply(spark, ["A", "B", "C", "D", "E", "G", "a", None], "string", R.product_tier) == [
        "PRIME", "PRIME", "NEAR_PRIME", "NEAR_PRIME", "SUBPRIME", "SUBPRIME", "UNCLASSIFIED", "UNCLASSIFIED"]
    assert apply(spark, [36, 60, 12, None], "long", R.term_category) == ["SHORT_TERM", "LONG_TERM", "OTHER", "OTHER"]
    assert apply(spark, ["credit_card", "moving", "car", "small_business", "wedding", "educational", "other"],
                 "string", R.purpose_group) == ["DEBT_MANAGEMENT", "HOUSING", "ASSET_ACQUISITION", "BUSINESS",
                                                "PERSONAL", "EDUCATION", "OTHER"]
    assert apply(spark, ["CA", "FL", "DC", "KS", "NM", "PR", "ca", None], "string", R.region) == [
        "WEST", "SOUTH", "NORTHEAST", "MIDWEST", "MOUNTAIN", "OTHER", "OTHER", "OTHER"]


def test_revenue_loss_and_default(spark):
    df = spark.createDataFrame([
        ("DEFAULT", 1000.0, 1200.0, 100.0, 5.0, 10.0, 2.0),
        ("CHARGED_OFF", 1000.0, 300.0, 50.0, None, 0.0, 0.0),
        ("PERFORMING", 1000.0, 1100.0, 100.0, 0.0, 0.0, 0.0),
    ], "cat string, amt double, paid double, interest double, fees double, rec double, coll double")
    got = df.select(R.loss_amount("cat", "amt", "paid"), R.is_default("cat"),
                    R.net_revenue("interest", "fees", "rec", "coll")).collect()
    assert [tuple(r) for r in got] == [(-200.0, True, 113.0), (700.0, True, None), (0.0, False, 100.0)]


def test_alert_and_scores(spark):
    df = spark.createDataFrame([(0.21, 100001.0), (0.21, 100000.0), (0.15, 0.0), (0.1000001, 0.0), (None, 1.0)],
                               "rate double, exposure double")
    assert [r[0] for r in df.select(R.risk_alert_level("rate", "exposure")).collect()] == [
        "CRITICAL", "HIGH", "ELEVATED", "ELEVATED", "NORMAL"]
    assert apply(spark, [180, 181, 365, 366, None], "long", R.recency_score) == [3, 2, 2, 1, 1]
    assert apply(spark, [3, 2, 1, 0, None], "long", R.frequency_score) == [3, 2, 1, 1, 1]
    assert apply(spark, [5000.0, 4999.99, 1000.0, 999.0, None], "double", R.monetary_score) == [3, 2, 2, 1, 1]


def test_sales_action_and_priority(spark):
    df = spark.createDataFrame([
        (6000.0, 0, 2, 10), (6000.0, 0, 3, 10), (1500.0, 1, 1, 10), (10.0, 0, 1, 400),
        (10.0, 2, 1, 400), (None, 0, 0, None),
    ], "r double, d long, div long, days long")
    got = [tuple(x) for x in df.select(R.sales_action("r", "d", "div", "days"), R.rm_priority("r", "d")).collect()]
    assert got == [("HIGH_VALUE_CROSS_SELL", "P1_HIGH"), ("GROW_RELATIONSHIP", "P1_HIGH"),
                   ("RISK_MANAGEMENT", "P2_MEDIUM"), ("REACTIVATION_TARGET", "P3_LOW"),
                   ("RISK_MANAGEMENT", "P3_LOW"), ("NURTURE", "P3_LOW")]


def test_title_case(spark):
    got = apply(spark, ["VICE-PRESIDENT", "o'NEIL's aide", "  sr. engineer iii", "café manager", None], "string",
                title_case)
    assert got == ["Vice-President", "O'neil's Aide", "  Sr. Engineer Iii", "Café Manager", None]


def test_surrogate_key_separates_null_from_empty(spark):
    df = spark.createDataFrame([("A", None), ("A", "")], "a string, b string")
    keys = [r[0] for r in df.select(surrogate_key("a", "b")).collect()]
    assert keys[0] != keys[1] and all(len(k) == 32 for k in keys)
