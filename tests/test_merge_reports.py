"""Reports on merges and loads, against results worked out by hand."""

from __future__ import annotations

import datetime as dt
import uuid

from loanbook import jobs
from loanbook.operators import merge
from loanbook.plans import builds, checks
from loanbook.session import shared_dir
from loanbook.sources.store import TableStore

T = dt.datetime
SCHEMA = "loan_id long, amount double, loaded_at timestamp_ntz"
MARK = T(2024, 1, 10)
# Made-up arrivals: one key in two versions, one repeated exactly, late rows and rows without a load time.
ARRIVALS = [(1, 1.0, T(2024, 1, 11)), (1, 2.0, T(2024, 1, 12, 8)), (2, 1.0, T(2024, 1, 12)), (2, 1.0, T(2024, 1, 12)), (3, 1.0, T(2024, 1, 12, 9)),
            (3, 1.0, T(2024, 1, 10)), (4, 1.0, T(2024, 1, 9)), (5, 1.0, None)]


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def new_store(spark) -> TableStore:
    return TableStore(spark, shared_dir(spark, "test-merge-reports", uuid.uuid4().hex))


def test_repeated_and_skipped_arrivals(spark):
    arrivals = spark.createDataFrame(ARRIVALS, SCHEMA)
    assert rows(builds.delta_versions(arrivals, lambda df: df, MARK, "loan_id", "updates")) == [
        ("updates", 1, 2, 2, T(2024, 1, 12, 8)), ("updates", 2, 2, 1, T(2024, 1, 12))]
    assert rows(builds.skipped_rows(arrivals, MARK, "loan_id", "updates")) == [
        ("updates", 3, T(2024, 1, 10), "LATE"), ("updates", 4, T(2024, 1, 9), "LATE"), ("updates", 5, None, "NO_LOAD_TIME")]


def test_daily_runs_log_what_each_day_changed(spark):
    store = new_store(spark)
    store.write("fact", spark.createDataFrame([(1, 0.0, MARK), (9, 0.0, T(2024, 1, 1))], SCHEMA))
    arrivals = spark.createDataFrame(ARRIVALS, SCHEMA)
    day = lambda d: dt.date(2024, 1, d)
    assert rows(builds.daily_runs(store, "fact", arrivals, arrivals, "loan_id")) == sorted([
        (day(9), 1, 0, 0, 0), (day(10), 1, 0, 0, 0), (day(11), 1, 1, 0, 1), (day(12), 4, 3, 2, 1)], key=str)
    assert [r[:2] for r in rows(store.read("fact"))] == [(1, 2.0), (2, 1.0), (3, 1.0), (9, 0.0)]


def test_daily_runs_write_only_the_rows_they_change(spark):
    store = new_store(spark)
    day = lambda n: T(2024, 1, 1) + dt.timedelta(days=n)
    store.write("fact", spark.range(1000).selectExpr("id AS loan_id", "0D AS amount", "TIMESTAMP_NTZ'2024-01-01' AS loaded_at"))
    # Made-up arrivals: each day has a row of key 7, a new key and a row without a key.
    arrivals = spark.createDataFrame([(key, float(n), day(n)) for n in range(1, 5) for key in (7, 1000 + n, None)], SCHEMA)
    log = rows(builds.daily_runs(store, "fact", arrivals, arrivals, "loan_id"))
    assert [r[1:] for r in log] == [(3, 3, 2, 1)] * 4
    fact = store.read("fact")
    assert fact.count() == store.row_count("fact") == 1008
    assert rows(fact.where("loan_id = 7")) == [(7, 4.0, day(4))]
    written = spark.read.option("basePath", f"{store.root}/fact").parquet(f"{store.root}/fact").groupBy("v").count()
    assert sorted(r["count"] for r in written.collect()) == [3, 3, 3, 3, 1000, 1008]


def test_merged_changes_show_before_the_table_is_written_whole(spark):
    store = new_store(spark)
    store.write("fact", spark.createDataFrame([(1, 0.0, MARK), (2, 0.0, MARK)], SCHEMA))
    for amount, key, new in ((1.0, 2, False), (2.0, 3, True), (3.0, 2, False)):
        changed = spark.createDataFrame([(key, amount, MARK, new)], SCHEMA + ", is_new boolean")
        assert store.merge("fact", changed, "loan_id", "is_new") == (1, int(new))
    again = TableStore(spark, store.root)
    assert [r[:2] for r in rows(again.read("fact"))] == [(1, 0.0), (2, 3.0), (3, 2.0)]
    assert again.row_count("fact") == 3


def test_full_refresh_replaces_the_fact_without_merging(spark):
    store = new_store(spark)
    store.write("fact", spark.createDataFrame([(8, 1.0, MARK)], SCHEMA))
    found = builds.full_refresh(store, "fact", spark.createDataFrame(ARRIVALS, SCHEMA))
    assert rows(found) == rows(store.read("fact")) == sorted(ARRIVALS, key=str)


def test_a_repair_looks_for_no_mark_in_facts_it_has_just_loaded(spark, sf_small, monkeypatch):
    def refuse(*_):
        raise AssertionError("the fact was read again for a mark that is known")

    expected, store = rows(jobs.late_row_repair(spark, sf_small)), new_store(spark)
    with monkeypatch.context() as patched:
        patched.setattr(merge, "high_water_mark", refuse)
        assert rows(jobs.late_row_repair(spark, sf_small, store=store)) == expected != []
    assert rows(jobs.late_row_repair(spark, sf_small, store=store)) == []


def test_members_whose_history_differs_from_the_fact(spark):
    borrowers = spark.createDataFrame([(1, 2), (1, 2), (2, 1), (3, 3), (4, 0)], "member_id long, total_loans long")
    facts = spark.createDataFrame([(1,), (1,), (3,), (None,), (5,)], "member_id long")
    assert rows(builds.history_drift(borrowers, facts)) == [(2, 1, 0, 1), (3, 3, 1, 2)]


def test_freshness_at_and_beyond_its_limits(spark):
    loaded = lambda *times: spark.createDataFrame([(t,) for t in times], "loaded_at timestamp_ntz")
    now, hour = T(2024, 1, 2), dt.timedelta(hours=1)
    graded = lambda **tables: {r.table_name: (r.age_seconds, r.status) for r in checks.source_freshness(tables, now, 12 * hour, 24 * hour).collect()}
    assert graded(raw_loans=loaded(now - 12 * hour, None), raw_payments=loaded(now - 13 * hour, now - 99 * hour), raw_customers=loaded(now - 25 * hour)) == {
        "raw_loans": (43200, "pass"), "raw_payments": (46800, "warn"), "raw_customers": (90000, "error")}
    assert graded(raw_loans=loaded(now + hour), raw_payments=loaded(None), raw_customers=loaded(now)) == {
        "raw_loans": (-3600, "pass"), "raw_payments": (None, "error"), "raw_customers": (0, "pass")}
