"""Builds, data tests, approximate reports and time-zone independence."""

from __future__ import annotations

import datetime as dt
import threading
import uuid

import pytest
from pyspark.sql import functions as F

from loanbook import jobs
from loanbook.plans import builds as B
from loanbook.plans import marts as M
from loanbook.operators.quality import Check, failure_counts
from loanbook.plans.sql_statements import sql_for
from loanbook.session import shared_dir
from loanbook.sources.raw import SchemaMismatch, read_raw
from loanbook.sources.store import TableStore
from tests.helpers import compare_with_sql, duck
from tests.test_tables import check_default_cohorts

AS_OF = dt.date(2025, 1, 1)


def new_store(spark) -> TableStore:
    return TableStore(spark, shared_dir(spark, "test-builds", uuid.uuid4().hex))


def sql_count(spark, raw_dir: str, name: str) -> int:
    con = duck(raw_dir, spark)
    return con.execute(f"SELECT count(*) FROM ({sql_for(name)})").fetchall()[0][0]


def test_full_build_writes_every_table(spark, odd_dir):
    store = new_store(spark)
    counts = {r["table_name"]: r["row_count"] for r in jobs.full_build(spark, odd_dir, AS_OF, store=store).collect()}
    assert list(counts) == B.BUILD_ORDER
    borrowers = store.read("dim_borrowers")
    raw_loans, raw_customers = (read_raw(spark, odd_dir, name) for name in ("raw_loans", "raw_customers"))
    cohorts = M.mart_default_analysis(store.read("fct_loan_originations"), borrowers).count()
    by_hand = {"dim_dates": 6939, "dim_borrowers": counts["stg_customers"], "mart_default_analysis": cohorts,
               "stg_loans": raw_loans.where("loan_amnt > 0").count(), "stg_customers": raw_customers.where("member_id is not null").count(),
               "mart_product_penetration": M.product_cells(store.read("fct_loan_originations"), borrowers).count(),
               "mart_customer_segmentation": borrowers.select(*M.SEGMENT_BORROWER_KEYS).distinct().count()}
    for name in B.BUILD_ORDER:
        assert counts[name] == (by_hand[name] if name in by_hand else sql_count(spark, odd_dir, name)), name
        assert store.read(name).count() == counts[name]


def test_incremental_build_merges_facts_and_rerun_changes_nothing(spark, odd_dir):
    store = new_store(spark)
    first = {r["table_name"]: r["row_count"] for r in jobs.incremental_build(spark, odd_dir, AS_OF, store=store).collect()}
    assert first["fct_loan_originations"] == sql_count(spark, odd_dir, "fct_loan_upsert")
    assert first["fct_payments"] == sql_count(spark, odd_dir, "fct_payment_upsert")
    compare_with_sql(store.read("fct_loan_originations"), sql_for("fct_loan_upsert"), odd_dir)
    assert first["stg_loans"] == sql_count(spark, odd_dir, "fct_loan_full_refresh")
    for name in ("stg_loans", "stg_payments", "stg_customers"):  # each clean row is written once, though the first build comes before the updates
        assert spark.read.parquet(f"{store.root}/{name}").count() == first[name]
    for name, read in (("fct_loan_originations", "loan_updates"), ("fct_payments", "payment_updates")):
        assert 0 < spark.read.parquet(f"{store.root}/{name}_winners").count() <= read_raw(spark, odd_dir, read).count()
    before = {name: store.read(name).collect() for name in B.BUILD_ORDER}
    second = {r["table_name"]: r["row_count"] for r in jobs.incremental_build(spark, odd_dir, AS_OF, store=store).collect()}
    assert second == first
    for name in B.BUILD_ORDER:
        after = store.read(name).collect()
        assert sorted(map(repr, after)) == sorted(map(repr, before[name])), name


def test_quality_report_counts_failures(spark, odd_dir):
    report = {r["check_name"]: (r["failures"], r["passed"]) for r in jobs.quality_report(spark, odd_dir).collect()}
    assert len(report) == 23
    con = duck(odd_dir)
    dup_customers = con.execute(
        "SELECT count(*) FROM (SELECT member_id FROM raw_customers WHERE member_id IS NOT NULL "
        "GROUP BY member_id HAVING count(*) > 1)").fetchall()[0][0]
    null_customers = con.execute("SELECT count(*) FROM raw_customers WHERE member_id IS NULL").fetchall()[0][0]
    assert report["unique:raw_customers.member_id"] == (dup_customers, dup_customers == 0)
    assert report["not_null:raw_customers.member_id"] == (null_customers, null_customers == 0)
    assert report["non_negative:stg_loans.loan_amnt"] == (0, True)
    assert report["accepted_values:stg_payments.payment_classification"] == (0, True)
    assert all(passed == (failures == 0) for failures, passed in report.values())


def test_quality_checks_fail_on_made_up_dirty_rows(spark):
    # Made-up rows: a repeated key, a NULL key, an unknown label and a negative amount.
    df = spark.createDataFrame([(1, "LOW", -5.0), (1, "LOW", 3.0), (None, "ODD", 2.0), (2, None, 1.0)],
                               "k long, tier string, amt double")
    checks = [Check("unique", "t", "k"), Check("not_null", "t", "k"),
              Check("accepted_values", "t", "tier", ("LOW", "HIGH")), Check("non_negative", "t", "amt")]
    got = {r["check_name"]: r["failures"] for r in failure_counts(df, checks).collect()}
    assert got == {"unique:t.k": 1, "not_null:t.k": 1, "accepted_values:t.tier": 1, "non_negative:t.amt": 1}


def test_approximate_penetration_within_bounds(spark, sf_mid):
    exact = {tuple(r[:6]): (r["unique_borrowers"], r["product_penetration_rate"])
             for r in jobs.mart_product_penetration(spark, sf_mid).collect()}
    approx = jobs.product_penetration_approx(spark, sf_mid).collect()
    assert len(approx) == len(exact)
    for r in approx:
        borrowers, rate = exact[tuple(r[:6])]
        if borrowers == 0:
            assert r["approx_unique_borrowers"] == 0
        else:
            assert abs(r["approx_unique_borrowers"] - borrowers) <= 0.10 * borrowers
        if rate is not None:
            assert abs(r["approx_penetration_rate"] - rate) <= 0.20 * rate


def test_approximate_borrowers_by_region(spark, sf_mid):
    sql = sql_for("fct_loan_originations")
    con = duck(sf_mid, spark)
    con.execute(f"CREATE TABLE fct AS {sql}")
    region = sql_for("region_of_state").replace("{state}", "state")
    exact = {(r[0], r[1]): (r[2], r[3]) for r in con.execute(
        f"SELECT {region} AS region, year(issue_date), count(*), count(DISTINCT member_id) FROM fct GROUP BY 1, 2"
    ).fetchall()}
    got = jobs.borrowers_by_region_approx(spark, sf_mid).collect()
    assert len(got) == len(exact)
    for r in got:
        loans, borrowers = exact[(r["region"], r["origination_year"])]
        assert r["loans"] == loans
        assert abs(r["approx_borrowers"] - borrowers) <= 0.10 * borrowers
        assert (r["approx_borrowers"] == 0) == (borrowers == 0)


def test_raw_schema_check(spark, sf_small, tmp_path):
    assert jobs.raw_schema_check(spark, sf_small).count() == 0
    bad = read_raw(spark, sf_small, "raw_payments").drop("loaded_at").withColumn("payment_amnt", F.lit("x"))
    bad = bad.withColumn("extra", F.lit(1))
    folder = str(tmp_path)
    bad.write.parquet(f"{folder}/raw_payments.parquet")
    for name in ["raw_loans", "raw_customers"]:
        read_raw(spark, sf_small, name).write.parquet(f"{folder}/{name}.parquet")
    problems = {(r["column_name"], r["status"]) for r in jobs.raw_schema_check(spark, folder).collect()}
    assert problems == {("loaded_at", "MISSING"), ("payment_amnt", "TYPE_MISMATCH"), ("extra", "EXTRA")}
    with pytest.raises(SchemaMismatch):
        read_raw(spark, folder, "raw_payments")


@pytest.mark.parametrize("name,params", [
    ("skipped_late_rows", {}),
    ("fct_loan_upsert", {}),
    ("source_freshness", {"now": "2025-04-01 00:00:00", "warn_seconds": 43200, "error_seconds": 86400}),
])
def test_results_do_not_depend_on_session_time_zone(spark, odd_dir, name, params):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        compare_with_sql(getattr(jobs, name)(spark, odd_dir), sql_for(name, **params), odd_dir)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


@pytest.mark.parametrize("partitions", ["3", "37"])
def test_mart_does_not_depend_on_partitioning(spark, odd_dir, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        check_default_cohorts(spark, odd_dir)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_tables_that_do_not_read_each_other_are_written_together(spark):
    together = threading.Barrier(3, timeout=30)

    class MeetingStore:
        """Writes nothing, and no table before three are being written."""

        def __init__(self):
            self.spark = spark

        def stage(self, name, df):
            together.wait()
            return f"{name}-1", 0

        def read_version(self, name, version):
            return version

    assert B.Staging(MeetingStore()).put_all({"a": None, "b": None, "c": None}) == {"a": "a-1", "b": "b-1", "c": "c-1"}
