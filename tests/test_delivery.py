"""Delivered files taken all the way into the business tables."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from loanbook import jobs
from loanbook.plans import builds as B
from loanbook.plans import delivery as DL
from loanbook.plans import loading as L
from loanbook.plans import staging as S
from loanbook.schemas import CSV_LINES, PAYMENT_CSV_COLUMNS
from loanbook.session import shared_dir
from loanbook.sources.raw import read_raw
from loanbook.sources.store import TableStore
from tests.test_csv_load import good_fields, header

LOAD_TIME, AS_OF = dt.datetime(2025, 5, 1), dt.date(2025, 1, 1)


def made_up_files(spark, loan_id: int, payment_id: int, file: str = "a.csv"):
    # Made-up lines: one restates a known loan twice, one payment comes twice, some have no id, some can't be loaded.
    loans = [header(), ",".join(good_fields(str(loan_id), loan_status="Default")), ",".join(good_fields(str(loan_id), loan_status="Charged Off")),
             ",".join(good_fields("")), ",".join(good_fields("", loan_amnt="-5")), ",".join(good_fields("", loan_amnt="n/a"))]
    payments = [",".join(PAYMENT_CSV_COLUMNS), f"{payment_id},{loan_id},2025-04-01,10,5,5,0,90,POSTED", f"{payment_id},{loan_id},2025-04-01,20,5,5,0,80, posted ",
                f",{loan_id},2025-04-02,30,5,5,0,70,POSTED", f",{loan_id},2025-04-02,,5,5,0,70,POSTED", "1,2,3", ""]
    return {name: spark.createDataFrame([(file, i, line) for i, line in enumerate(lines, start=1)], CSV_LINES)
            for name, lines in (("raw_loans", loans), ("raw_payments", payments))}


@pytest.fixture(scope="module")
def delivered(spark, sf_small):
    """A store after one delivery, the tables that it was given, and the report."""
    store = TableStore(spark, shared_dir(spark, "test-delivery", uuid.uuid4().hex))
    raw = {name: read_raw(spark, sf_small, name) for name in ("raw_loans", "raw_payments", "raw_customers")}
    known = (raw["raw_loans"].where("loan_amnt > 0").agg(F.min("loan_id")).first()[0],
             raw["raw_payments"].where("payment_amnt > 0").agg(F.min("payment_id")).first()[0])
    report = DL.deliver(spark, store, raw, made_up_files(spark, *known), LOAD_TIME, AS_OF).collect()
    return store, raw, known, {r.table_name: (r.rows_before, r.rows_after) for r in report}


def test_every_table_takes_its_part_of_a_delivery(spark, delivered):
    store, raw, (loan_id, payment_id), report = delivered
    loans, payments = raw["raw_loans"], raw["raw_payments"]
    clean_loans, clean_payments = loans.where("loan_amnt > 0").count(), payments.where("payment_amnt is not null").count()
    assert report["raw_loans"] == (loans.count(), loans.count() + 4)
    assert report["raw_payments"] == (payments.count(), payments.count() + 4)
    assert report["stg_loans"] == (clean_loans, clean_loans + 3)
    assert report["stg_payments"] == (clean_payments, clean_payments + 3)
    assert report["fct_loan_originations"] == (clean_loans, clean_loans + 1)
    assert report["fct_payments"] == (clean_payments, clean_payments + 1)
    assert list(report) == ["raw_loans", "raw_payments", *DL.BUILT]
    for name in DL.BUILT:
        assert store.read(name).count() == report[name][1], name

    fact = store.read("fct_loan_originations")
    assert [r.loan_status_category for r in fact.where(F.col("loan_id") == loan_id).collect()] == ["CHARGED_OFF"]  # the later line
    assert [r.payment_amount for r in store.read("fct_payments").where(F.col("payment_id") == payment_id).collect()] == [20.0]
    new = L.grown(store, "raw_payments", payments).where(F.col("loaded_at") == F.lit(LOAD_TIME).cast("timestamp_ntz"))
    assert new.where(F.col("payment_id") != payment_id).join(payments, "payment_id", "left_semi").count() == 0
    assert new.select("payment_id").distinct().count() == 3
    assert {(r.file_name, r.line_number) for r in store.read_all(L.PAYMENTS.rejects).collect()} == {("a.csv", 6), ("a.csv", 7)}
    volume = store.read("mart_portfolio_performance").where("origination_month = '2024-10'").agg(F.sum("loans_originated")).first()[0]
    assert volume == fact.where("date_format(issue_date, 'yyyy-MM') = '2024-10'").count()


def test_a_first_delivery_cleans_each_raw_row_once(spark, delivered):
    store, raw, *_ = delivered
    committed = {name: [r.version for r in store.commits().where(F.col("table_name") == name).select("version").distinct().orderBy("version").collect()]
                 for name in ("stg_loans", "stg_payments", "stg_customers")}
    assert len(committed["stg_customers"]) == 1
    for table, clean in (("loans", S.stg_loans), ("payments", S.stg_payments)):
        first, extended = committed[f"stg_{table}"]
        assert extended.startswith(f"{first}&")
        stored, rebuilt = store.read(f"stg_{table}"), clean(L.grown(store, f"raw_{table}", raw[f"raw_{table}"]))
        assert stored.exceptAll(rebuilt).isEmpty() and rebuilt.exceptAll(stored).isEmpty()


def test_the_same_files_change_nothing_and_a_failed_run_leaves_no_trace(spark, delivered, monkeypatch):
    store, raw, known, report = delivered
    before = store.current_versions()
    again = DL.deliver(spark, store, raw, made_up_files(spark, *known), LOAD_TIME, AS_OF).collect()
    assert {r.table_name: (r.rows_before, r.rows_after) for r in again} == {name: (after, after) for name, (_, after) in report.items()}
    assert store.current_versions() == before

    def broken(*_):
        raise OSError("a made-up failure in the last step")

    monkeypatch.setattr(B, "_marts", broken)
    with pytest.raises(OSError):
        DL.deliver(spark, store, raw, made_up_files(spark, *known, file="b.csv"), dt.datetime(2025, 5, 2), AS_OF)
    assert TableStore(spark, store.root).current_versions() == before
    assert L.unloaded_lines(store, made_up_files(spark, *known, file="b.csv")["raw_loans"], L.LOANS).count() == 6


def test_loaded_rows_reach_staging(spark, sf_small, monkeypatch):
    store = TableStore(spark, shared_dir(spark, "test-delivery", uuid.uuid4().hex))
    monkeypatch.setattr(jobs, "warehouse", lambda spark, raw_dir: store)
    before = jobs.stg_loans(spark, sf_small).count()
    appended = jobs.raw_loan_csv_load(spark, sf_small)
    assert appended.count() > 0
    assert jobs.stg_loans(spark, sf_small).count() == before + appended.where("loan_amnt > 0").count()
    assert jobs.raw_loan_csv_load(spark, sf_small).count() == 0
