"""Lateness, forecasts, default curves and successions, against results worked out by hand or recounted in Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from loanbook import jobs
from loanbook.plans import cohorts, forecasts, settlement, successions
from loanbook.plans.facts import fct_loan_originations
from loanbook.plans.staging import stg_loans
from loanbook.sources.raw import read_raw

D = dt.date


def test_payments_settle_the_earliest_instalments(spark):
    # Made-up bills and payments, seen from 31 March 2024.
    billed = [
        (1, D(2024, 1, 10), 100.10), (1, D(2024, 2, 10), 100.10), (1, D(2024, 3, 10), 100.10), (1, D(2024, 4, 10), 100.10),  # April isn't due
        (2, D(2024, 1, 10), 50.0), (2, D(2024, 1, 10), 50.0), (2, D(2024, 1, 10), 20.0), (2, D(2024, 3, 20), 30.0),  # one exact repeat, one split bill
        (3, D(2024, 1, 1), 10.0), (3, D(2024, 2, 1), 0.0), (3, None, 99.0), (3, D(2024, 2, 2), None),  # a holiday and unusable bills
        (4, D(2023, 11, 1), 5.0), (5, D(2024, 5, 1), 5.0), (6, D(2024, 3, 31), 7.0)]
    paid = [
        (1, D(2024, 3, 30), 100.10, "POSTED"), (1, D(2024, 1, 2), 60.0, None), (1, D(2024, 2, 2), 500.0, "REVERSED"), (1, D(2024, 4, 1), 500.0, "POSTED"),
        (2, D(2024, 1, 10), 70.0, "PENDING"), (2, None, 500.0, "POSTED"), (3, D(2024, 1, 5), 25.0, "POSTED"), (4, D(2024, 1, 1), -5.0, "POSTED"),
        (4, D(2024, 1, 1), 5.0, "RETURNED"), (6, D(2024, 1, 1), 6.99, "POSTED"), *[(99, D(2024, 1, 1), 1.0, "POSTED")] * 50]
    found = settlement.days_past_due(spark.createDataFrame(billed, "loan_id long, due_date date, amount_due double"), spark.createDataFrame(
        paid, "loan_id long, payment_date date, payment_amount double, payment_status string"), D(2024, 3, 31)).collect()
    assert sorted(map(tuple, found)) == [
        (1, 300.30, 160.10, 140.20, D(2024, 2, 10), 50, "Late (31-120 days)"),
        (2, 100.0, 70.0, 30.0, D(2024, 3, 20), 11, "In Grace Period"),
        (3, 10.0, 25.0, 0.0, None, 0, "Current"),
        (4, 5.0, 0.0, 5.0, D(2023, 11, 1), 151, "Default"),
        (6, 7.0, 6.99, 0.01, D(2024, 3, 31), 0, "Current")]


def test_lateness_of_all_loans_matches_settling_bill_by_bill(spark, odd_dir):
    as_of, due, paid = D(2024, 12, 31), defaultdict(set), Counter()
    for loan, date, amount in read_raw(spark, odd_dir, "scheduled_payments").collect():
        if date and date <= as_of and amount and amount > 0:
            due[loan].add((date, round(amount * 100)))
    for r in jobs.staged_payments(spark, odd_dir).collect():
        if r.payment_date and r.payment_date <= as_of and r.payment_amount >= 0 and r.payment_status not in ("REVERSED", "RETURNED"):
            paid[r.loan_id] += round(r.payment_amount * 100)
    expected = {}
    for loan, bills in due.items():
        left, unpaid = paid[loan], []
        for date, amount in sorted(bills):
            left -= amount
            unpaid += [date] if left < 0 else []
        expected[loan] = (sum(a for _, a in bills) / 100, paid[loan] / 100, min(unpaid, default=None))
    found = jobs.loan_days_past_due(spark, odd_dir).collect()
    assert {r.loan_id: (r.total_due, r.total_paid, r.oldest_unpaid_date) for r in found} == expected and len(found) == len(expected)


def by_hand_cash_flow(loans, as_of):
    month = lambda d: d.year * 12 + d.month - 1
    flows = defaultdict(lambda: [0.0, 0.0])
    for issue, amount, received, term, rate, installment in loans:
        balance = amount - received
        last = max(month(issue) + term, month(as_of) + 1)
        for at in range(month(as_of) + 1, last + 1):
            interest = balance * rate / 1200
            principal = balance if at == last else min(max(installment - interest, 0), balance)
            balance -= principal
            flows[f"{at // 12}-{at % 12 + 1:02}"][0] += principal
            flows[f"{at // 12}-{at % 12 + 1:02}"][1] += interest
    return flows


def test_cash_flows_follow_each_loan_month_by_month(spark):
    # Made-up loans: usual ones, paid up early, without interest, with an instalment under the interest, past maturity.
    as_of = D(2024, 12, 31)
    loans = [(D(2024, 1, 1), 10000.0, 500.0, 36, 12.5, 334.5), (D(2023, 6, 30), 5000.0, 4900.0, 60, 9.0, 104.0), (D(2024, 12, 1), 900.0, 0.0, 12, 0.0, 80.0),
             (D(2024, 5, 1), 1000.0, 0.0, 10, 24.0, 5.0), (D(2015, 1, 1), 800.0, 100.0, 36, 10.0, 20.0), (D(2024, 12, 31), 100.0, 0.0, 1, 30.0, 1.0)]
    schema = "issue_date date, loan_amount double, total_principal_received double, term_months long, interest_rate double, installment double, is_default boolean"
    left_out = [(D(2024, 1, 1), 100.0, 0.0, 36, 10.0, 5.0, True), (D(2025, 1, 1), 100.0, 0.0, 36, 10.0, 5.0, False), (D(2024, 1, 1), 100.0, 100.0, 36, 10.0, 5.0, False),
                (D(2024, 1, 1), 100.0, None, 36, 10.0, 5.0, False), (D(2024, 1, 1), 100.0, 0.0, None, 10.0, 5.0, False), (None, 100.0, 0.0, 36, 10.0, 5.0, False)]
    found = {r.due_month: r for r in forecasts.cash_flow_forecast(spark.createDataFrame([(*loan, False) for loan in loans] + left_out, schema), as_of).collect()}
    expected = by_hand_cash_flow(loans, as_of)
    assert found.keys() == expected.keys() and min(found) == "2025-01" and max(found) == "2028-06" and len(found) == 42
    for month, (principal, interest) in expected.items():
        assert (found[month].expected_principal, found[month].expected_interest) == pytest.approx((principal, interest), abs=1e-6), month
    assert sum(r.expected_principal for r in found.values()) == pytest.approx(sum(loan[1] - loan[2] for loan in loans))


def test_default_curves_have_every_month_and_never_fall(spark):
    # Made-up loans of two months; the last default falls after the report's month.
    rows = [(D(2024, 1, 1), False, None), (D(2024, 1, 15), True, D(2024, 3, 2)), (D(2024, 1, 1), True, D(2023, 12, 1)), (D(2024, 1, 1), True, D(2024, 9, 1)),
            (D(2024, 3, 1), True, None), (D(2024, 5, 1), True, None), (None, True, None)]
    found = cohorts.vintage_default_curve(spark.createDataFrame(rows, "issue_date date, is_default boolean, last_payment_date date"), D(2024, 4, 30))
    assert sorted(map(tuple, found.collect())) == [
        ("2024-01", 0, 4, 1, 0.25), ("2024-01", 1, 4, 1, 0.25), ("2024-01", 2, 4, 2, 0.5), ("2024-01", 3, 4, 2, 0.5),
        ("2024-03", 0, 1, 1, 1.0), ("2024-03", 1, 1, 1, 1.0)]


def test_moves_between_status_categories(spark):
    schema = "loan_id long, loan_amount double, loan_status_category string"
    before = spark.createDataFrame([(1, 10.0, "PERFORMING"), (2, 20.0, "PERFORMING"), (3, 30.0, "PERFORMING"), (4, 5.0, "WATCH")], schema)
    winners = spark.createDataFrame([(2, 99.0, "DEFAULT"), (4, 99.0, "PERFORMING"), (5, 99.0, "DEFAULT")], schema)
    assert sorted(map(tuple, cohorts.status_migration(before, winners).collect())) == [
        ("PERFORMING", "DEFAULT", 1, 20.0, 1 / 3), ("PERFORMING", "PERFORMING", 2, 40.0, 2 / 3), ("WATCH", "PERFORMING", 1, 5.0, 1.0)]


def test_status_migration_counts_every_loan_of_the_fact(spark, odd_dir):
    moves = jobs.loan_status_migration(spark, odd_dir).collect()
    merged = {r.loan_id: r.loan_status_category for r in jobs.fct_loan_upsert(spark, odd_dir).select("loan_id", "loan_status_category").collect()}
    before = [(r.loan_status_category, merged[r.loan_id]) for r in jobs.loans_plan(spark, odd_dir).select("loan_id", "loan_status_category").collect()]
    assert {(r.from_category, r.to_category): r.loans for r in moves} == Counter(before)


def test_next_loans_are_those_of_one_window(spark):
    # Made-up loans: one member holds a third, dates and purposes repeat, some values are null.
    rng = random.Random(5)
    rows = [(i, rng.choice([1, 1, 2, 3, 4, 5, None]), rng.choice([D(2024, m, 1) for m in range(1, 7)] + [None]), rng.choice(["car", "house", None]))
            for i in rng.sample(range(10_000), 600)]
    pairs, days, members = Counter(), Counter(), defaultdict(list)
    for loan, member, issued, purpose in rows:
        if member is not None and issued is not None:
            members[member].append((issued, loan, purpose))
    for loans in members.values():
        loans.sort(key=lambda loan: loan[:2])
        for (issued, _, purpose), (later, _, following) in zip(loans, loans[1:]):
            pairs[purpose, following] += 1
            days[purpose, following] += (later - issued).days
    found = successions.next_loan_purposes(spark.createDataFrame(rows, "loan_id long, member_id long, issue_date date, loan_purpose string")).collect()
    assert len(found) == len(pairs)
    for r in found:
        key, total = (r.loan_purpose, r.next_purpose), sum(n for (purpose, _), n in pairs.items() if purpose == r.loan_purpose)
        assert (r.pairs, r.share, r.avg_days_between) == pytest.approx((pairs[key], pairs[key] / total, days[key] / pairs[key]))


def test_changed_customer_records(spark):
    first, second, third = (dt.datetime(2024, 1, day) for day in (1, 2, 3))
    rows = [(1, first, 10.0, "RENT", None), (1, first, 10.0, "RENT", None), (1, second, 20.0, "RENT", None), (1, third, 10.0, "RENT", None),  # there and back
            (2, first, 10.0, "OWN", 1.0), (2, second, 10.0, "OWN", 1.0), (2, third, None, "OWN", 1.0),  # loaded again unchanged, then a null
            (3, first, None, None, None), (3, second, None, None, None), (4, first, 5.0, "OWN", 1.0)]
    schema = "member_id long, loaded_at timestamp_ntz, annual_income double, home_ownership string, revolving_utilization double"
    found = successions.customer_version_changes(spark.createDataFrame(rows, schema)).collect()
    assert sorted(map(tuple, found)) == [
        (1, 2, first, second, 10.0, 20.0, "RENT", "RENT", None, None), (1, 3, second, third, 20.0, 10.0, "RENT", "RENT", None, None),
        (2, 3, second, third, 10.0, None, "OWN", "OWN", 1.0, 1.0)]


def ordered_share(scored):
    """Share of pairs of a defaulted and a paid loan in which the defaulted one scores higher, ties counting half."""
    ranked, below, right = sorted(scored), 0, 0.0
    for score in sorted({s for s, _ in ranked}):
        tied = [bad for s, bad in ranked if s == score]
        right += sum(tied) * (below + (len(tied) - sum(tied)) / 2)
        below += len(tied) - sum(tied)
    bad = sum(b for _, b in ranked)
    return right / (bad * (len(ranked) - bad))


def test_defaults_score_higher_than_paid_loans(spark, data_root):
    loans = fct_loan_originations(stg_loans(read_raw(spark, f"{data_root}/sf0.1", "raw_loans")))
    scores = forecasts.default_probability_scores(loans, D(2022, 1, 1))
    outcomes = loans.where("is_default or loan_status_raw = 'Fully Paid'").select("loan_id", "is_default")
    scored = [(r.default_probability, r.is_default) for r in scores.join(outcomes, "loan_id").collect()]
    assert ordered_share(scored) >= 0.6


def test_scores_rest_on_what_is_known_at_issue(spark, sf_mid):
    loans = fct_loan_originations(stg_loans(read_raw(spark, sf_mid, "raw_loans"))).cache()
    cutoff = D(2022, 1, 1)
    later = F.col("issue_date") >= F.lit(cutoff)
    # Made-up facts of later loans: other outcomes must not matter, and unknown or new values must still give a score.
    outcome = {"is_default": ~F.col("is_default"), "loan_status_raw": F.lit("?"), "total_payment": F.lit(0.0), "recoveries": F.lit(9.0)}
    changed = loans.withColumns({name: F.when(later, value).otherwise(F.col(name)) for name, value in outcome.items()})
    unknown = loans.where(later).limit(3).withColumns({c: F.lit(None).cast(loans.schema[c].dataType) for c in forecasts.AMOUNTS + forecasts.NUMBERS + ["grade"]}
                                                     ).withColumns({"loan_purpose": F.lit("a new one"), "state": F.lit("??"), "loan_id": -F.col("loan_id")})
    scores = {r.loan_id: r.default_probability for r in forecasts.default_probability_scores(loans, cutoff).collect()}
    again = {r.loan_id: r.default_probability for r in forecasts.default_probability_scores(changed.unionByName(unknown), cutoff).collect()}
    assert len(scores) == loans.where(later).count() and {k: v for k, v in again.items() if k > 0} == pytest.approx(scores, abs=1e-9)
    assert all(0 <= again[k] <= 1 for k in again) and sum(k < 0 for k in again) == 3
    assert {r.default_probability for r in forecasts.default_probability_scores(loans, D(1990, 1, 1)).collect()} == {0.5}
