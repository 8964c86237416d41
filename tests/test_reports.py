"""Reports on small tables made up for the tests, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from loanbook.plans import insights as I

JAN, FEB, APR = dt.date(2024, 1, 9), dt.date(2024, 2, 3), dt.date(2024, 4, 30)
LOAN_COLUMNS = ("loan_id long, member_id long, grade string, loan_purpose string, state string, issue_date date, loan_amount double, "
                "total_payment double, total_principal_received double, net_revenue double, is_default boolean, loss_amount double, "
                "debt_to_income double, loan_status_category string, loan_status_raw string, last_payment_date date")
LOANS = [
    (1, 10, "A", "car", "CA", JAN, 100.0, 50.0, 40.0, 10.0, False, 0.0, 30.0, "WATCH", "In Grace Period", FEB),
    (2, 10, "A", "car", "CA", JAN, 200.0, 20.0, 10.0, None, True, 190.0, 30.1, "DEFAULT", "Default", None),
    (3, 10, "A", "home", "WA", FEB, 300.0, 30.0, 30.0, 5.0, False, 0.0, None, "DELINQUENT", "Late (31-120 days)", APR),
    (4, 11, "A", "car", "NY", FEB, 400.0, 40.0, 40.0, 1.0, True, 360.0, 40.0, "CHARGED_OFF", "Charged Off", None),
    (5, None, "B", "car", None, APR, 0.0, 0.0, 0.0, 0.0, False, 0.0, 1.0, "CURRENT", "Current", None),
    (6, 12, "A", "car", "NY", APR, 500.0, 60.0, None, 4.0, False, 0.0, 2.0, "WATCH", "In Grace Period", None),
]
PAYMENT_COLUMNS = ("loan_id long, payment_date date, payment_amount double, late_fee_amount double, payment_classification string")
PAYMENTS = [(1, JAN, 5.0, 0.0, "ON_TIME"), (1, FEB, 6.0, 1.0, "LATE"), (1, FEB, 6.0, 1.0, "LATE"), (4, FEB, 0.0, None, "MISSED"),
            (5, None, 1.0, 0.0, "ON_TIME"), (None, FEB, 2.0, 0.0, "LATE"), (99, APR, 3.0, 0.0, "MISSED")]


@pytest.fixture(scope="module")
def loans(spark):
    return spark.createDataFrame(LOANS, LOAN_COLUMNS).cache()


@pytest.fixture(scope="module")
def payments(spark):
    return spark.createDataFrame(PAYMENTS, PAYMENT_COLUMNS).cache()


def rows(df) -> set[tuple]:
    found = [tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_loans_at_risk_show_unpaid_principal(loans):
    assert rows(I.at_risk_loans(loans).select("loan_id", "outstanding_principal", "last_payment_date")) == {
        (1, 60.0, FEB), (3, 270.0, APR), (6, None, None)}


def test_regional_penetration_counts_each_borrower_once(loans):
    assert rows(I.regional_penetration(loans)) == {
        ("WEST", "car", 1, 1, 1.0), ("WEST", "home", 1, 1, 1.0), ("NORTHEAST", "car", 2, 2, 1.0), ("OTHER", "car", 0, 0, None)}


def test_default_rate_by_debt_band_keeps_the_threshold_normal(loans):
    assert rows(I.default_by_dti_region(loans)) == {
        ("A", "NORMAL", "WEST", 1, 0, 0.0, 0.0), ("A", "HIGH", "WEST", 1, 1, 1.0, 190.0), ("A", "UNKNOWN", "WEST", 1, 0, 0.0, 0.0),
        ("A", "HIGH", "NORTHEAST", 1, 1, 1.0, 360.0), ("A", "NORMAL", "NORTHEAST", 1, 0, 0.0, 0.0), ("B", "NORMAL", "OTHER", 1, 0, 0.0, 0.0)}


def test_growth_does_not_bridge_a_month_without_loans(loans):
    assert rows(I.monthly_growth_by_series(loans)) == {
        ("A", "car", "2024-01", 2, None, None), ("A", "car", "2024-02", 1, 2, -0.5), ("A", "car", "2024-04", 1, None, None),
        ("A", "home", "2024-02", 1, None, None), ("B", "car", "2024-04", 1, None, None)}


def test_portfolio_totals(loans):
    assert rows(I.portfolio_totals(loans)) == {(6, 3, 1500.0, 200.0, 20.0, 2, round(2 / 6, 6), 550.0, round(-530 / 1500, 6))}
    empty = I.portfolio_totals(loans.limit(0)).first()
    assert (empty["loans"], empty["default_rate"], empty["net_yield"]) == (0, None, None)


def test_states_with_equal_default_rates_share_a_rank(loans):
    assert rows(I.state_risk_ranking(loans).select("state", "loans", "defaults", "default_rate", "risk_rank")) == {
        ("CA", 2, 1, 0.5, 1), ("NY", 2, 1, 0.5, 1), ("WA", 1, 0, 0.0, 3), (None, 1, 0, 0.0, 3)}


def test_payments_per_loan_count_repeats_and_skip_missing_loans(payments):
    assert rows(I.loan_payment_summary(payments)) == {
        (1, 3, 1, 2, 0, 17.0, 2.0, JAN, FEB), (4, 1, 0, 0, 1, 0.0, None, FEB, FEB), (5, 1, 1, 0, 0, 1.0, 0.0, None, None),
        (99, 1, 0, 0, 1, 3.0, 0.0, APR, APR)}


def test_payments_per_month_keep_those_without_a_date(payments):
    assert rows(I.payment_monthly_summary(payments)) == {
        ("2024-01", "ON_TIME", 1, 5.0, 0.0, 1), ("2024-02", "LATE", 3, 14.0, 2.0, 1), ("2024-02", "MISSED", 1, 0.0, None, 1),
        (None, "ON_TIME", 1, 1.0, 0.0, 1), ("2024-04", "MISSED", 1, 3.0, 0.0, 1)}


def test_late_rates_leave_out_payments_of_unknown_loans(payments, loans):
    assert rows(I.late_payment_rate_by_grade(payments, loans)) == {("A", 4, 2, 1, 0.5, 0.25), ("B", 1, 0, 0, 0.0, 0.0)}


def test_reports_on_borrower_segments(spark):
    segments = spark.createDataFrame(
        [(1, "HIGH", "CA", 2, 9.0, "P1", "HIGH_VALUE_CROSS_SELL", 1), (1, "HIGH", "NY", 2, 1.0, "P1", "HIGH_VALUE_CROSS_SELL", 2),
         (2, "LOW", "CA", 1, None, "P2", "NURTURE", 1)],
        "member_id long, income_tier string, state string, total_loans long, total_revenue_generated double, rm_priority string, "
        "sales_action string, product_diversity long")
    assert rows(I.single_product_cross_sell_targets(segments)) == {(1, "HIGH", "CA", 2, 9.0, "P1")}
    assert rows(I.sales_action_summary(segments)) == {("HIGH_VALUE_CROSS_SELL", "P1", 2, 1, 10.0), ("NURTURE", "P2", 1, 1, None)}


def test_risk_segments_count_rows_and_members_apart(spark):
    borrowers = spark.createDataFrame(
        [(1, "LOW_RISK", "HIGH", 2, 10.0, 1.0), (1, "LOW_RISK", "HIGH", 2, 10.0, 1.0), (2, "LOW_RISK", "HIGH", 0, None, None)],
        "member_id long, risk_segment string, income_tier string, total_loans long, total_borrowed double, estimated_lifetime_interest double")
    assert rows(I.risk_segment_summary(borrowers)) == {("LOW_RISK", "HIGH", 3, 2, 2, 20.0, 2.0)}


def test_all_products_that_tie_for_the_first_rank_are_listed(spark):
    cells = spark.createDataFrame([("a", 1), ("b", 1), ("c", 3)], "loan_purpose string, profitability_rank long")
    assert rows(I.top_product_per_segment(cells)) == {("a", 1), ("b", 1)}
