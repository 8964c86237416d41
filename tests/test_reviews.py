"""Offers, expected losses, reviews, repairs and raw-table checks, against results worked out by hand or recounted in Python."""

from __future__ import annotations

import datetime as dt
import math
import uuid
from collections import defaultdict

import pytest

from loanbook import jobs
from loanbook.plans import checks, forecasts, insights, offers, repairs
from loanbook.session import shared_dir
from loanbook.sources.raw import read_raw
from loanbook.sources.store import TableStore

D, T = dt.date, dt.datetime


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_expected_losses_follow_the_defaults_of_the_grade(spark):
    # Made-up loans seen from June 2024. Grade A: four loans reach age 2, one defaults there; two reach age 5, one defaults there.
    schema = ("loan_id long, grade string, issue_date date, is_default boolean, loan_status_raw string, last_payment_date date, loan_amount double, "
              "total_principal_received double, loss_amount double, term_months long, interest_rate double, installment double")
    loan = lambda i, grade, issued, default, status, last, amount=1000.0, got=0.0, loss=0.0, term=36: (
        i, grade, issued, default, status, last, amount, got, loss, term, 10.0, 50.0)
    table = spark.createDataFrame([
        loan(1, "A", D(2024, 1, 1), True, "Charged Off", D(2024, 3, 9), 1000.0, 200.0, 400.0),
        loan(2, "A", D(2024, 1, 1), True, "Default", D(2024, 6, 30), 500.0, 300.0, 100.0),
        loan(3, "A", D(2024, 1, 1), False, "Fully Paid", D(2024, 3, 1), 900.0, 900.0),
        loan(4, "A", D(2024, 1, 1), False, "Current", None, 1000.0, 400.0),  # age 5: nothing ahead
        loan(5, "A", D(2024, 5, 1), False, None, None, 700.0, 0.0),  # age 1: both defaults ahead
        loan(6, "A", D(2024, 5, 1), False, "Current", None, 300.0, 0.0, term=2),  # matures at age 2
        loan(7, None, D(2024, 6, 1), True, "Default", None, 10.0, None, None), loan(8, None, D(2024, 6, 1), False, "Current", None, 50.0),
        loan(9, "A", D(2024, 7, 1), True, "Default", D(2024, 7, 1)), loan(10, "B", D(2020, 1, 1), False, "Current", None, 80.0)], schema)
    found = {r.loan_id: tuple(r)[1:] for r in forecasts.expected_loan_losses(table, D(2024, 6, 30)).collect()}
    share = 500 / 1000  # lost over owed, of loans 1 and 2
    both = 1 - (1 - 1 / 4) * (1 - 1 / 2)
    expected = {4: (600.0, 0.0), 5: (700.0, both), 6: (300.0, 1 / 4), 8: (50.0, 0.0), 10: (80.0, 0.0)}
    assert found.keys() == expected.keys()
    for i, (balance, chance) in expected.items():
        assert found[i] == pytest.approx((balance, chance, balance * chance * share)), i
    assert forecasts.expected_loan_losses(table.where("loan_id = 8"), D(2024, 6, 30)).first().expected_loss == 0


def test_offers_are_what_similar_borrowers_took(spark):
    # Members 1 to 3 have a car and a house, 4 a car and a wedding, 5 a car alone; "other" is never offered.
    have = [(m, p) for m in (1, 2, 3) for p in ("car", "house", "car")] + [(4, "car"), (4, "wedding"), (5, "car"), (5, None), (None, "house"), (6, "other"), (6, "car")]
    loans = spark.createDataFrame(have, "member_id long, loan_purpose string")
    customers = spark.createDataFrame([(5,), (5,), (1,), (7,)], "member_id long")
    near = {"house": round(3 / math.sqrt(6 * 3), 6), "wedding": round(1 / math.sqrt(6), 6)}
    assert rows(offers.cross_sell_offers(customers, loans)) == [
        (1, 1, "wedding", near["wedding"]), (5, 1, "house", near["house"]), (5, 2, "wedding", near["wedding"])]
    assert rows(offers.cross_sell_offers(customers, loans, 1)) == [(1, 1, "wedding", near["wedding"]), (5, 1, "house", near["house"])]


def test_quarterly_review_counts_borrowers_once(spark):
    schema = "issue_date date, member_id long, grade string, loan_purpose string, state string, loan_amount double, net_revenue double, is_default boolean"
    found = {tuple(r)[:4]: tuple(r)[4:] for r in insights.quarterly_business_review(spark.createDataFrame([
        (D(2023, 2, 1), 1, "A", "car", "CA", 100.0, 5.0, False), (D(2024, 1, 1), 1, "A", "car", "CA", 100.0, None, False),
        (D(2024, 3, 31), 1, "E", "house", "CA", 50.0, None, True), (D(2024, 2, 1), 2, "A", "car", "CA", 50.0, 7.0, False),
        (D(2024, 2, 1), 2, "A", "car", "NY", 10.0, 1.0, False), (D(2024, 2, 1), None, None, None, None, 5.0, 1.0, False), (None, 3, "A", "car", "CA", 9.0, 1.0, False)],
        schema)).collect()}
    assert found["2024-Q1", "ALL", "ALL", "ALL"] == (5, 2, 1, 215.0, 9.0, 0.2, pytest.approx(1.15))
    assert found["2024-Q1", "PRIME", "ASSET_ACQUISITION", "WEST"] == (2, 2, 1, 150.0, 7.0, 0.0, 0.5)
    assert found["2024-Q1", "SUBPRIME", "HOUSING", "ALL"] == (1, 1, 0, 50.0, None, 1.0, None)
    assert found["2024-Q1", "UNCLASSIFIED", "OTHER", "OTHER"] == (1, 0, 0, 5.0, 1.0, 0.0, None)
    assert found["2023-Q1", "ALL", "ALL", "WEST"] == (1, 1, 1, 100.0, 5.0, 0.0, None)
    assert len(found) == 8 + (8 + 6 + 4 + 7)  # each cell of a quarter has 8 combinations, of which later cells share some


def test_failed_and_pooled_payments_by_month(spark):
    payments = spark.createDataFrame([
        (1, D(2024, 1, 5), 10.0, "POSTED"), (1, D(2024, 1, 9), -10.0, "REVERSED"), (2, D(2024, 1, 1), 4.0, "RETURNED"), (2, D(2024, 2, 1), -3.0, None),
        (9, D(2024, 1, 1), 7.0, "POSTED"), (None, None, 8.0, "REVERSED")], "loan_id long, payment_date date, payment_amount double, payment_status string")
    loans = spark.createDataFrame([(1, "A"), (2, "A"), (3, "B")], "loan_id long, grade string")
    assert rows(insights.payment_reversal_summary(payments, loans)) == sorted([
        ("A", "2024-01", 3, 1, 1, 1, 2, 14.0, 2 / 3), ("A", "2024-02", 1, 0, 0, 1, 1, 3.0, 1.0),
        (None, "2024-01", 1, 0, 0, 0, 0, 0.0, 0.0), (None, None, 1, 1, 0, 0, 1, 8.0, 1.0)], key=str)
    assert rows(insights.pooled_loan_payments(payments, 1)) == [("2024-01", "POSTED", 1, 10.0), ("2024-01", "REVERSED", 1, -10.0)]


def test_orphans_find_their_borrower_by_credit_record(spark):
    credit = "earliest_cr_line date, revol_bal long, total_acc long, pub_rec long"
    loans = spark.createDataFrame([
        (1, None, 5.0, None, D(2000, 1, 1), 10, 3, 0), (2, 77, 5.0, None, D(2001, 1, 1), 10, 3, 0), (3, None, 5.0, None, None, 10, 3, 0),
        (4, 100, 5.0, None, D(2000, 1, 1), 10, 3, 0), (5, None, 5.0, None, D(2000, 1, 1), 11, 3, 0)],
        f"loan_id long, member_id long, loan_amnt double, issue_date date, {credit}")
    customers = spark.createDataFrame([
        (100, D(2000, 1, 1), 10, 3, 0), (100, D(2000, 1, 1), 10, 3, 0), (200, D(2001, 1, 1), 10, 3, 0), (201, D(2001, 1, 1), 10, 3, 0), (300, None, 10, 3, 0)],
        "member_id long, credit_history_start_date date, revolving_balance long, total_accounts long, public_records long")
    assert rows(repairs.orphan_loan_borrowers(loans, customers)) == [
        (1, "NO_MEMBER", 1, 100), (2, "UNKNOWN_MEMBER", 2, None), (3, "NO_MEMBER", 0, None), (5, "NO_MEMBER", 0, None)]


def test_late_rows_replace_only_older_ones(spark):
    schema = "loan_id long, amount double, loaded_at timestamp_ntz"
    fact = spark.createDataFrame([(1, 1.0, T(2024, 1, 5)), (2, 1.0, T(2024, 1, 5)), (3, 1.0, None), (4, 1.0, T(2024, 1, 5))], schema)
    late = spark.createDataFrame([(1, 2.0, T(2024, 1, 4)), (1, 3.0, T(2024, 1, 6)), (1, 3.0, T(2024, 1, 6)), (2, 2.0, T(2024, 1, 5)), (3, 2.0, T(2020, 1, 1)),
                                  (4, 2.0, None), (5, 2.0, None), (6, 2.0, None), (6, 4.0, T(2023, 1, 1))], schema)
    store = TableStore(spark, shared_dir(spark, "test-reviews", uuid.uuid4().hex))
    store.write("fact", fact)
    changed = rows(repairs.repair_facts(store, {"fact": (late, "updates", "loan_id")}))
    assert changed == [
        ("updates", 1, "REPLACED", T(2024, 1, 5), T(2024, 1, 6)), ("updates", 3, "REPLACED", None, T(2020, 1, 1)),
        ("updates", 5, "INSERTED", None, None), ("updates", 6, "INSERTED", None, T(2023, 1, 1))]
    assert [r[:2] for r in rows(store.read("fact"))] == [(1, 3.0), (2, 1.0), (3, 2.0), (4, 1.0), (5, 2.0), (6, 4.0)]
    assert rows(repairs.repair_facts(store, {"fact": (late, "updates", "loan_id")})) == []


def test_no_delivered_row_is_newer_than_the_repaired_fact(spark, sf_small):
    store = TableStore(spark, shared_dir(spark, "test-reviews", uuid.uuid4().hex))
    changed = jobs.late_row_repair(spark, sf_small, store).collect()
    assert {r.action for r in changed} == {"INSERTED", "REPLACED"} and len({(r.source, r.record_id) for r in changed}) == len(changed)
    for name, raw, key, kept in (("fct_loan_originations", ("raw_loans", "loan_updates"), "loan_id", "loan_amnt > 0"),
                                 ("fct_payments", ("raw_payments", "payment_updates"), "payment_id", "payment_amnt is not null")):
        newest = defaultdict(lambda: T.min)
        for table in raw:
            for r in read_raw(spark, sf_small, table).where(kept).select(key, "loaded_at").collect():
                newest[r[key]] = max(newest[r[key]], r.loaded_at or T.min)
        assert {r[key]: r.loaded_at or T.min for r in store.read(name).collect()} == newest
    assert jobs.late_row_repair(spark, sf_small, store).count() == 0


def test_checks_of_raw_keys_statuses_and_amounts(spark):
    tables = {"raw_loans": spark.createDataFrame([(1,), (1,), (2,), (None,), (None,)], "loan_id long"),
              "raw_payments": spark.createDataFrame([(1,), (2,)], "payment_id long"),
              "raw_customers": spark.createDataFrame([(5,), (5,), (5,), (None,)], "member_id long")}
    assert rows(checks.raw_key_duplicates(tables)) == [("raw_customers", 5, 3), ("raw_loans", 1, 2)]
    assert rows(checks.raw_key_nulls(tables)) == [
        ("raw_customers", "member_id", 1, False), ("raw_loans", "loan_id", 2, False), ("raw_payments", "payment_id", 0, True)]
    loans = spark.createDataFrame([(1, "Issued", 5.0), (2, "Issued", -5.0), (3, " Current", None), (4, "Current", -1.0), (5, None, 0.0)],
                                  "loan_id long, loan_status string, loan_amnt double")
    assert rows(checks.unmapped_loan_statuses(loans)) == [(" Current", 1, 0), ("Issued", 2, 1)]
    assert [r[0] for r in rows(checks.negative_loan_amounts(loans))] == [2, 4]


def test_orphans_of_both_kinds(spark):
    loans = spark.createDataFrame([(1, None, 5.0, None), (2, 7, 5.0, None), (3, 8, 5.0, None)], "loan_id long, member_id long, loan_amnt double, issue_date date")
    members = spark.createDataFrame([(8,), (8,)], "member_id long")
    assert rows(checks.orphan_loans(loans, members)) == [(1, None, 5.0, None, "NO_MEMBER"), (2, 7, 5.0, None, "UNKNOWN_MEMBER")]
    payments = spark.createDataFrame([(1, None, None, 5.0), (2, 9, None, 5.0), (3, 1, None, 5.0)], "payment_id long, loan_id long, payment_date date, payment_amount double")
    assert {r[0]: r[1] for r in [(r.payment_id, r.loan_id) for r in checks.orphan_payments(payments, loans).collect()]} == {1: None, 2: 9}
