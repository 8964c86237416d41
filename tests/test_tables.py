"""The thirteen tables against their plain-SQL statements, on clean and dirty data."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from loanbook import jobs
from loanbook.plans import dimensions as D
from loanbook.plans import staging as S
from loanbook.plans.sql_statements import sql_for
from loanbook.schemas import RAW_CUSTOMERS, RAW_LOANS
from tests.helpers import compare_with_sql

AS_OF = dt.date(2025, 1, 1)

TABLE_JOBS = {
    "stg_payments": jobs.stg_payments,
    "dim_loan_products": jobs.dim_loan_products,
    "dim_geography": jobs.dim_geography,
    "fct_loan_originations": jobs.fct_loan_originations,
    "fct_payments": jobs.fct_payments,
    "mart_portfolio_performance": jobs.mart_portfolio_performance,
}


@pytest.mark.parametrize("name", list(TABLE_JOBS))
def test_table_matches_sql_on_mid_scale(spark, sf_mid, name):
    df = TABLE_JOBS[name](spark, sf_mid)
    compare_with_sql(df, sql_for(name), sf_mid)


@pytest.mark.parametrize("name", list(TABLE_JOBS))
def test_table_matches_sql_on_dirty_data(spark, odd_dir, name):
    df = TABLE_JOBS[name](spark, odd_dir)
    compare_with_sql(df, sql_for(name), odd_dir)


def test_staged_loans_and_customers(spark):
    # Made-up raw rows: one usual, one with an amount that leaves it out.
    loan = {"loan_id": 1, "member_id": 2, "loan_amnt": 500.0, "term": " 36 months", "emp_length": "10+ years", "home_ownership": " rent ",
            "loan_status": "Late (16-30 days)", "purpose": " Debt_Consolidation", "application_type": "individual", "issue_d": dt.date(2024, 1, 1)}
    loans = spark.createDataFrame([loan, loan | {"loan_amnt": -1.0}, loan | {"loan_amnt": None}], RAW_LOANS)
    [row] = S.stg_loans(loans).collect()
    assert (row.loan_id, row.term_months, row.emp_length_years, row.home_ownership, row.loan_status_category, row.loan_status_raw, row.loan_purpose) == (
        1, 36, 10, "RENT", "DELINQUENT", "Late (16-30 days)", "debt_consolidation")
    assert (row.application_type, row.issue_date, row.grade, row.last_payment_date) == ("INDIVIDUAL", dt.date(2024, 1, 1), None, None)
    customer = {"member_id": 2, "emp_title": " night-shift NURSE", "emp_length": "< 1 year", "annual_inc": 0.0, "addr_state": "CA", "revol_util": 12.5}
    customers = spark.createDataFrame([customer, customer, customer | {"member_id": None}], RAW_CUSTOMERS)
    rows = S.stg_customers(customers).collect()
    assert len(rows) == 2 and (rows[0].emp_length_years, rows[0].annual_income, rows[0].state, rows[0].revolving_utilization) == (0, 0.0, "CA", 12.5)


def total(values):
    known = [v for v in values if v is not None]
    return sum(known) if known else None


def cells(loans, borrowers, key):
    """Each cell's pairs of a loan and a borrower row of its member; a loan of no known member stays once."""
    by_member, found = defaultdict(list), defaultdict(list)
    for b in borrowers:
        by_member[b.member_id].append(b)
    for loan in loans:
        for b in by_member.get(loan.member_id) or [None]:
            found[key(loan, b)].append(loan)
    return found


def of(borrower, name):
    return borrower and borrower[name]


def check_default_cohorts(spark, raw_dir):
    """The default mart, recounted loan by loan."""
    expected = cells(jobs.fct_loan_originations(spark, raw_dir).collect(), jobs.dim_borrowers(spark, raw_dir).collect(), lambda loan, b: (
        loan.grade, loan.sub_grade, of(b, "income_tier"), of(b, "risk_segment"), of(b, "home_ownership"), loan.loan_purpose, loan.state))
    found = jobs.mart_default_analysis(spark, raw_dir).collect()
    assert len(found) == len(expected)
    for row in found:
        loans = expected[tuple(row)[:7]]
        bad = [x for x in loans if x.is_default]
        late = [x.loan_amount for x in loans if x.loan_status_category in ("WATCH", "DELINQUENT")]
        assert (row.total_loans, row.defaults, row.at_risk_count) == (len(loans), len(bad), len(late))
        assert (row.total_exposure, row.at_risk_exposure) == pytest.approx((total(x.loan_amount for x in loans), sum(late)))
        assert (row.avg_interest_rate, row.avg_dti) == pytest.approx((mean(x.interest_rate for x in loans), mean(x.debt_to_income for x in loans)))
        assert (row.total_loss, row.avg_loss_given_default, row.total_recoveries) == pytest.approx(
            (total(x.loss_amount for x in loans), mean(x.loss_amount for x in bad), total(x.recoveries for x in loans)))
        rate = len(bad) / len(loans)
        assert row.default_rate == pytest.approx(rate)
        assert row.risk_alert_level == ("CRITICAL" if rate > 0.2 and row.total_exposure > 100000 else "HIGH" if rate > 0.15 else "ELEVATED" if rate > 0.1 else "NORMAL")


@pytest.mark.parametrize("raw", ["sf_mid", "odd_dir"])
def test_default_cohorts_match_counting_loans(spark, request, raw):
    check_default_cohorts(spark, request.getfixturevalue(raw))


@pytest.mark.parametrize("raw", ["sf_mid", "odd_dir"])
def test_product_cells_match_counting_loans(spark, request, raw):
    raw_dir = request.getfixturevalue(raw)
    expected = cells(jobs.fct_loan_originations(spark, raw_dir).collect(), jobs.dim_borrowers(spark, raw_dir).collect(), lambda loan, b: (
        loan.grade, loan.loan_purpose, loan.term_months, of(b, "income_tier"), of(b, "risk_segment"), loan.state))
    found = jobs.mart_product_penetration(spark, raw_dir).collect()
    assert len(found) == len(expected)
    members, profits = Counter(), defaultdict(list)
    for key, loans in expected.items():
        members[key[3], key[5]] += len({x.member_id for x in loans} - {None})
    for row in found:
        profits[row.income_tier, row.state].append(row.net_profit)
    for row in found:
        loans, segment = expected[tuple(row)[:6]], (row.income_tier, row.state)
        borrowers = len({x.member_id for x in loans} - {None})
        assert (row.total_loans, row.unique_borrowers, row.default_count) == (len(loans), borrowers, sum(x.is_default for x in loans))
        assert row.product_penetration_rate == (pytest.approx(borrowers / members[segment]) if members[segment] else None)
        revenue, losses = total(x.net_revenue for x in loans), total(x.loss_amount for x in loans)
        assert (row.total_net_revenue, row.total_losses) == pytest.approx((revenue, losses))
        assert row.net_profit == (None if None in (revenue, losses) else pytest.approx(revenue - losses))
        better = [p for p in profits[segment] if row.net_profit is not None and (p is None or p > row.net_profit)]
        assert row.profitability_rank == len(better) + 1


@pytest.mark.parametrize("raw", ["sf_mid", "odd_dir"])
def test_risk_segments_match_sql(spark, request, raw):
    raw_dir = request.getfixturevalue(raw)
    compare_with_sql(jobs.risk_segment_summary(spark, raw_dir), sql_for("risk_segment_summary"), raw_dir,
                     built={"dim_borrowers": jobs.dim_borrowers(spark, raw_dir)})


def mean(values):
    known = [v for v in values if v is not None]
    return sum(known) / len(known) if known else None


@pytest.mark.parametrize("raw", ["sf_mid", "odd_dir"])
def test_borrower_history_matches_counting_loans(spark, request, raw):
    raw_dir = request.getfixturevalue(raw)
    loans = defaultdict(list)
    for loan in jobs.stg_loans(spark, raw_dir).collect():
        loans[loan["member_id"]].append(loan)
    customers = Counter(r["member_id"] for r in jobs.stg_customers(spark, raw_dir).collect())
    found = jobs.dim_borrowers(spark, raw_dir).collect()
    assert Counter(r["member_id"] for r in found) == customers
    for row in found:
        own = loans[row["member_id"]]
        status = Counter(loan["loan_status_category"] for loan in own)
        borrowed, rate = sum(loan["loan_amnt"] for loan in own), mean(loan["int_rate"] for loan in own)
        assert row["total_loans"] == len(own) and row["total_borrowed"] == pytest.approx(borrowed)
        assert row["estimated_lifetime_interest"] == pytest.approx(borrowed * (rate or 0) / 100)
        assert (row["default_count"], row["chargeoff_count"], row["performing_count"]) == (
            status["DEFAULT"], status["CHARGED_OFF"], status["PERFORMING"])
        assert row["latest_loan_date"] == max((x["issue_date"] for x in own if x["issue_date"]), default=None)
        high = status["DEFAULT"] + status["CHARGED_OFF"] > 0
        assert (row["risk_segment"] == "HIGH_RISK") == high


@pytest.mark.parametrize("raw", ["sf_mid", "odd_dir"])
def test_customer_segmentation_matches_scoring_each_member(spark, request, raw):
    raw_dir = request.getfixturevalue(raw)
    loans = defaultdict(list)
    for loan in jobs.fct_loan_originations(spark, raw_dir).collect():
        loans[loan["member_id"]].append(loan)
    for row in jobs.mart_customer_segmentation(spark, raw_dir, AS_OF).collect():
        own = loans[row["member_id"]]
        assert row["product_diversity"] == len({x["loan_purpose"] for x in own} - {None})
        assert row["avg_revenue_per_loan"] == pytest.approx(mean(x["net_revenue"] for x in own))
        issued = [x["issue_date"] for x in own if x["issue_date"]]
        days = (AS_OF - max(issued)).days if issued else None
        assert row["days_since_last_loan"] == days
        assert row["recency_score"] == (1 if days is None or days > 365 else 2 if days > 180 else 3)
        revenue = row["total_revenue_generated"]
        best = revenue is not None and revenue >= 5000 and row["lifetime_defaults"] == 0
        assert (row["rm_priority"] == "P1_HIGH") == best
        assert (row["sales_action"] == "HIGH_VALUE_CROSS_SELL") == (best and row["product_diversity"] < 3)


def test_dim_dates_calendar(spark):
    rows = D.dim_dates(spark).orderBy("date_key").collect()
    assert len(rows) == 6939
    assert rows[0]["date_key"] == dt.date(2007, 1, 1)
    assert rows[-1]["date_key"] == dt.date(2025, 12, 30)
    first = rows[0].asDict()
    # 2007-01-01 was a Monday in ISO week 1.
    assert first["day_of_week"] == 1 and first["week_of_year"] == 1 and not first["is_weekend"]
    assert first["year_month"] == "2007-01" and first["year_quarter"] == "2007-Q1"
    assert first["fiscal_quarter"] == "Q1"
    sunday = rows[6].asDict()
    assert sunday["date_key"] == dt.date(2007, 1, 7) and sunday["day_of_week"] == 0 and sunday["is_weekend"]
