"""Taking delivered files all the way into the business tables in one commit."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.operators import merge as MG
from loanbook.plans import builds as B
from loanbook.plans import facts as FC
from loanbook.plans import loading as L
from loanbook.plans import staging as S
from loanbook.sources.store import TableStore

REPORT_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("rows_before", T.LongType()),
                              T.StructField("rows_after", T.LongType())])
BUILT = [name for name in B.BUILD_ORDER if name != "dim_dates"]


def latest_lines(rows: DataFrame, key: str) -> DataFrame:
    """One row per key: that of the last line, by file name and line number."""
    placed = rows.withColumn("_line", F.struct("file_name", "line_number")).drop("file_name", "line_number")
    return MG.latest_per_key(placed, key, "_line").drop("_line")


def deliver(spark: SparkSession, store: TableStore, delivered: dict[str, DataFrame], lines: dict[str, DataFrame],
            load_time: dt.datetime, as_of: dt.date) -> DataFrame:
    """Load new files, merge their rows into both facts and rebuild the rest; rows per table before and after.

    ``delivered`` holds the raw tables as first delivered, ``lines`` the lines of
    all files by raw table. Tables that aren't built yet are first built without
    the files. All that the run writes is committed together at its end: the raw
    rows, rejected lines, the ledger of files, facts, dimensions and marts. A run
    that fails leaves every table as it was, and one without new files changes none.
    """
    raw = {name: L.grown(store, name, rows) for name, rows in delivered.items()}
    first = not all(store.exists(name) for name in B.BUILD_ORDER)
    if first:
        B.full_build(spark, raw["raw_loans"], raw["raw_payments"], raw["raw_customers"], store, as_of)
    before, staged = {}, {}
    for name in lines:
        key = L.FEEDS[name].key
        before[name], last_id = raw[name].agg(F.count(F.lit(1)), F.max(key)).first()
        taken = spark.range(1).select(F.lit(last_id).cast("long").alias(key))
        staged |= L.stage_csv_load(store, lines[name], taken, load_time, L.FEEDS[name])
    before |= {name: store.row_count(name) for name in BUILT}
    if not any(staged[L.FEEDS[name].ledger][1] for name in lines):
        return report(spark, before, before)

    new = {name: store.read_version(L.FEEDS[name].loaded, staged[L.FEEDS[name].loaded][0]) for name in lines}
    loans = FC.fct_loan_originations(S.stg_loans(latest_lines(S.valid_loans(new["raw_loans"]), "loan_id")))
    payments = FC.fct_payments(S.stg_payments(latest_lines(S.valid_payments(new["raw_payments"]), "payment_id")))
    more = {name: new[name].select(*raw[name].columns) for name in lines}
    stage = B.Staging(store, staged)
    B.rebuild(stage, raw["raw_loans"], raw["raw_payments"], raw["raw_customers"], more["raw_loans"], more["raw_payments"], as_of,
              loans, payments, just_built=first)
    stage.commit()
    after = {name: before[name] + staged[L.FEEDS[name].loaded][1] for name in lines} | {name: stage.staged[name][1] for name in BUILT}
    return report(spark, before, after)


def report(spark: SparkSession, before: dict[str, int], after: dict[str, int]) -> DataFrame:
    return spark.createDataFrame([(name, before[name], after[name]) for name in before], REPORT_SCHEMA)
