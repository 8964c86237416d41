"""Builds that write tables: the full build, the incremental build and fact refreshes.

Every written table goes to a ``TableStore``: a build stages each table as a
new version and commits them together, so a failure anywhere leaves the
previous versions of all tables readable. Later layers read the staged
versions of earlier layers back from storage, which both reuses them and cuts
the lineage of each table at its inputs.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.operators import merge as MG
from loanbook.plans import dimensions as D
from loanbook.plans import facts as FC
from loanbook.plans import marts as M
from loanbook.plans import staging as S
from loanbook.sources.store import TableStore

BUILD_ORDER = [
    "stg_loans", "stg_payments", "stg_customers",
    "dim_borrowers", "dim_loan_products", "dim_geography", "dim_dates",
    "fct_loan_originations", "fct_payments",
    "mart_default_analysis", "mart_product_penetration", "mart_portfolio_performance",
    "mart_customer_segmentation",
]

ROW_COUNT_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()),
                                 T.StructField("row_count", T.LongType())])


class Staging:
    """Collects uncommitted versions of one build and reads them back."""

    def __init__(self, store: TableStore, staged: dict[str, tuple[str, int]] | None = None):
        self.store = store
        self.staged = dict(staged or {})

    def put(self, name: str, df: DataFrame) -> DataFrame:
        self.staged[name] = self.store.stage(name, df)
        return self.store.read_version(name, self.staged[name][0])

    def put_all(self, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """``put`` tables that don't read each other at the same time, so that the last tasks of one don't leave the cluster idle."""
        return self._at_once(self.put, tables)

    def extend(self, name: str, rows: DataFrame) -> DataFrame:
        """Add ``rows`` to the committed version of ``name``, whose own rows aren't written again."""
        self.staged[name] = self.store.extend(name, rows)
        return self.store.read_version(name, self.staged[name][0])

    def extend_all(self, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        return self._at_once(self.extend, tables)

    def _at_once(self, write: Callable[[str, DataFrame], DataFrame], tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        with ThreadPoolExecutor(len(tables)) as pool:
            written = {name: pool.submit(inheritable_thread_target(self.store.spark)(write), name, df) for name, df in tables.items()}
        return {name: done.result() for name, done in written.items()}

    def keep(self, name: str) -> None:
        """Leave ``name`` at its committed version but report it with this build."""
        self.staged.setdefault(name, self.store.current_versions()[name])

    def commit(self) -> None:
        self.store.commit(self.staged)

    def report(self, spark: SparkSession) -> DataFrame:
        rows = [(name, int(self.staged[name][1])) for name in BUILD_ORDER if name in self.staged]
        return spark.createDataFrame(rows, ROW_COUNT_SCHEMA)


def _marts(stage: Staging, loans: DataFrame, borrowers: DataFrame, as_of: dt.date) -> None:
    stage.put_all({
        "mart_default_analysis": M.mart_default_analysis(loans, borrowers),
        "mart_product_penetration": M.mart_product_penetration(loans, borrowers),
        "mart_portfolio_performance": M.mart_portfolio_performance(loans),
        "mart_customer_segmentation": M.mart_customer_segmentation(borrowers, loans, as_of),
    })


def _staging(stage: Staging, raw_loans: DataFrame, raw_payments: DataFrame, raw_customers: DataFrame) -> dict[str, DataFrame]:
    """Stage and return the clean tables."""
    return stage.put_all({"stg_loans": S.stg_loans(raw_loans), "stg_payments": S.stg_payments(raw_payments),
                          "stg_customers": S.stg_customers(raw_customers)})


def _extended_staging(stage: Staging, more_loans: DataFrame, more_payments: DataFrame) -> dict[str, DataFrame]:
    """Stage and return the committed clean tables with more raw rows, which alone are cleaned and written."""
    clean = stage.extend_all({"stg_loans": S.stg_loans(more_loans), "stg_payments": S.stg_payments(more_payments)})
    stage.keep("stg_customers")
    return clean | {"stg_customers": stage.store.read("stg_customers")}


def _dimensions(clean: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The plans of the dimensions built from clean tables."""
    loans = clean["stg_loans"]
    return {"dim_borrowers": D.dim_borrowers(clean["stg_customers"], loans),
            "dim_loan_products": D.dim_loan_products(loans), "dim_geography": D.dim_geography(loans)}


def full_build(spark: SparkSession, raw_loans: DataFrame, raw_payments: DataFrame, raw_customers: DataFrame,
               store: TableStore, as_of: dt.date) -> DataFrame:
    """Write all thirteen tables in layer order and commit them together.

    Returns (table_name, row_count) per written table.
    """
    stage = Staging(store)
    clean = _staging(stage, raw_loans, raw_payments, raw_customers)
    built = stage.put_all({**_dimensions(clean), "dim_dates": D.dim_dates(spark),
                           "fct_loan_originations": FC.fct_loan_originations(clean["stg_loans"]),
                           "fct_payments": FC.fct_payments(clean["stg_payments"])})
    _marts(stage, built["fct_loan_originations"], built["dim_borrowers"], as_of)
    stage.commit()
    return stage.report(spark)


@dataclass
class MergePlan:
    """A planned merge: the rows that count, the winners per key and the merged table."""
    mark: dt.datetime | None
    counted: DataFrame
    winners: DataFrame
    merged: DataFrame


def plan_merge(target: DataFrame | None, fresh: DataFrame, key: str, latest_wins: bool = True,
               mark: dt.datetime | None = None) -> MergePlan:
    """Plan the keyed high-water-mark merge of ``fresh`` fact rows into ``target``.

    ``target=None`` (or an empty target) is a full load of every fresh row,
    still one row per key. Without ``latest_wins`` a key arriving in differing
    versions stops the merge. ``mark`` is the target's high-water mark, if the
    caller knows it already.
    """
    mark = MG.high_water_mark(target) if mark is None else mark
    empty = target is None or (mark is None and target.limit(1).count() == 0)
    counted = MG.counted_rows(fresh, mark, empty)
    if not latest_wins:
        MG.require_single_versions(counted, key)
    winners = MG.latest_per_key(counted, key)
    merged = winners if target is None else MG.upsert(target, winners, key)
    return MergePlan(mark, counted, winners, merged)


def written_winners(store: TableStore, name: str, plan: MergePlan) -> tuple[DataFrame, int]:
    """The winners of a merge into fact ``name`` and their number, written once, as the merge reads them for their keys and for their rows."""
    version, count = store.stage(f"{name}_winners", plan.winners)
    return store.read_version(f"{name}_winners", version), count


def refresh_fact(store: TableStore, name: str, fresh: DataFrame, key: str, latest_wins: bool = True,
                 mark: dt.datetime | None = None) -> DataFrame:
    """Merge ``fresh`` into stored fact ``name`` (full load if missing), whose high-water ``mark`` may be known; return the stored fact."""
    target = store.read(name) if store.exists(name) else None
    plan = plan_merge(target, fresh, key, latest_wins, mark)
    if target is not None and plan.counted.limit(1).count() == 0:
        return target
    store.write(name, plan.merged)
    return store.read(name)


def incremental_build(spark: SparkSession, raw_loans: DataFrame, raw_payments: DataFrame, raw_customers: DataFrame,
                      loan_updates: DataFrame, payment_updates: DataFrame, store: TableStore,
                      as_of: dt.date) -> DataFrame:
    """Later run: merge new rows into both facts, rebuild staging, dimensions and marts.

    Starts with a full build from the first batch when the store is empty. The
    sources grow to raw plus update rows; the facts take only rows after their
    high-water marks, so a rerun with no new rows changes no table.
    """
    first = not all(store.exists(name) for name in BUILD_ORDER)
    new_loans = new_payments = None
    if first:
        full_build(spark, raw_loans, raw_payments, raw_customers, store, as_of)
        # The facts now hold every raw row, so only updates can be newer.
        new_loans, new_payments = FC.fct_loan_originations(S.stg_loans(loan_updates)), FC.fct_payments(S.stg_payments(payment_updates))
    stage = Staging(store)
    rebuild(stage, raw_loans, raw_payments, raw_customers, loan_updates, payment_updates, as_of, new_loans, new_payments, just_built=first)
    stage.commit()
    return stage.report(spark)


def rebuild(stage: Staging, raw_loans: DataFrame, raw_payments: DataFrame, raw_customers: DataFrame,
            more_loans: DataFrame, more_payments: DataFrame, as_of: dt.date,
            new_loans: DataFrame | None = None, new_payments: DataFrame | None = None, just_built: bool = False) -> None:
    """Stage all tables anew over the raw tables and ``more`` raw rows, but the facts, into which new rows are merged.

    The new fact rows are ``new_loans`` and ``new_payments``; without them, all
    rows of the sources loaded after the fact's newest one. Pass ``just_built``
    only if this run has built the committed tables from the same raw tables:
    their clean rows are then kept, and the ``more`` rows added to them.
    """
    if just_built:
        clean = _extended_staging(stage, more_loans, more_payments)
    else:
        clean = _staging(stage, raw_loans.unionByName(more_loans), raw_payments.unionByName(more_payments), raw_customers)
    loans, payments = clean["stg_loans"], clean["stg_payments"]
    stage.keep("dim_dates")
    merged = (_merged_fact(stage, "fct_loan_originations", FC.fct_loan_originations(loans) if new_loans is None else new_loans, "loan_id")
              | _merged_fact(stage, "fct_payments", FC.fct_payments(payments) if new_payments is None else new_payments, "payment_id"))
    built = stage.put_all(_dimensions(clean) | merged)
    fact_loans = built.get("fct_loan_originations")
    _marts(stage, stage.store.read("fct_loan_originations") if fact_loans is None else fact_loans, built["dim_borrowers"], as_of)


def _merged_fact(stage: Staging, name: str, fresh: DataFrame, key: str) -> dict[str, DataFrame]:
    """The plan of fact ``name`` with ``fresh`` rows merged in; none, and the fact is kept, if no row counts."""
    fact = stage.store.read(name)
    winners, count = written_winners(stage.store, name, plan_merge(fact, fresh, key))
    if not count:
        stage.keep(name)
        return {}
    return {name: MG.upsert(fact, winners, key)}


def full_refresh(store: TableStore, name: str, rebuilt: DataFrame) -> DataFrame:
    """Replace fact ``name`` with ``rebuilt`` (no merge, no dedupe) once it is fully written."""
    store.write(name, rebuilt)
    return store.read(name)


BATCH_LOG_SCHEMA = T.StructType([
    T.StructField("batch_date", T.DateType()), T.StructField("applied", T.LongType()),
    T.StructField("inserted", T.LongType()),
])


def winners_by_day(store: TableStore, fact: str, fresh: DataFrame, key: str) -> DataFrame:
    """What each daily run merges: per ``batch_date``, the calendar day of ``loaded_at``, the newest row of each key that counts.

    ``is_new`` marks a key's first day, if the fact doesn't have the key yet. A
    NULL key matches none, so it is always new.
    """
    target = store.read(fact)
    counted = MG.counted_rows(fresh, MG.high_water_mark(target), target_is_empty=False)
    dated = counted.withColumn("batch_date", F.to_date(F.col(MG.LOADED_AT)))
    winners = MG.latest_per_key(dated.withColumn("_run", F.struct("batch_date", key)), "_run").drop("_run")
    added = counted.groupBy(key).agg(F.to_date(F.min(MG.LOADED_AT)).alias("_added_on")).join(target.select(key), key, "left_anti")
    marked = (winners.join(added, key, "left")
              .withColumn("is_new", F.col(key).isNull() | F.col("batch_date").eqNullSafe(F.col("_added_on")))
              .select(*fresh.columns, "is_new", "batch_date"))
    version, _ = store.stage(f"{fact}_arrivals", marked.hint("rebalance", "batch_date"), partition_by=["batch_date"])
    return store.spark.read.schema(marked.schema).parquet(store.version_path(f"{fact}_arrivals", version))


def daily_runs(store: TableStore, fact: str, raw_updates: DataFrame, fresh: DataFrame, key: str) -> DataFrame:
    """Replay arriving rows as one incremental run per load day, in day order.

    ``fresh`` is ``raw_updates`` staged and shaped as fact rows. Each day's
    newest row per key is first written once, by day, so each run reads only its
    own. Each run merges its day into the stored fact exactly as a one-shot
    refresh would (strict high-water mark, which all rows of a later day are
    beyond, replace or insert) and commits the fact before the next day starts,
    so a replay that stops part way resumes where it stopped. A run writes only
    the rows that it changes; after the last one the fact is written whole.

    Returns the log: one row per load day with non-NULL ``loaded_at``, with
    the day's source rows and the keys applied, inserted and replaced.
    """
    source_rows = (raw_updates.where(F.col(MG.LOADED_AT).isNotNull())
                   .groupBy(F.to_date(F.col(MG.LOADED_AT)).alias("batch_date")).agg(F.count(F.lit(1)).alias("source_rows")))
    by_day = winners_by_day(store, fact, fresh, key)
    # One row per calendar day with staged rows: bounded by the calendar, not by the data.
    days = [row["batch_date"] for row in by_day.select("batch_date").distinct().orderBy("batch_date").collect()]
    log = []
    for day in days:
        winners = by_day.where(F.col("batch_date") == F.lit(day)).drop("batch_date")
        log.append((day, *store.merge(fact, winners, key, "is_new")))
    if log:
        store.write(fact, store.read(fact))
    runs = store.spark.createDataFrame(log, BATCH_LOG_SCHEMA)
    return (source_rows.join(runs, "batch_date", "left")
            .select("batch_date", "source_rows",
                    F.coalesce("applied", F.lit(0).cast("long")).alias("applied"),
                    F.coalesce("inserted", F.lit(0).cast("long")).alias("inserted"),
                    (F.coalesce("applied", F.lit(0).cast("long"))
                     - F.coalesce("inserted", F.lit(0).cast("long"))).alias("replaced")))


def delta_versions(fresh_raw: DataFrame, staged_filter, mark: dt.datetime | None, key: str,
                   source: str) -> DataFrame:
    """Keys repeated among the rows a merge would apply, compared on all raw columns."""
    counted = MG.counted_rows(staged_filter(fresh_raw), mark, target_is_empty=False)
    return (MG.key_versions(counted, key)
            .select(F.lit(source).alias("source"), F.col(key).alias("record_id"), "occurrences", "versions",
                    "latest_loaded_at"))


def skipped_rows(staged: DataFrame, mark: dt.datetime | None, key: str, source: str) -> DataFrame:
    """Rows a merge skips, with the reason: no load time, or late."""
    return (MG.late_rows(staged, mark)
            .select(F.lit(source).alias("source"), F.col(key).alias("record_id"), MG.LOADED_AT,
                    F.when(F.col(MG.LOADED_AT).isNull(), F.lit("NO_LOAD_TIME")).otherwise(F.lit("LATE"))
                    .alias("reason")))


def history_drift(borrowers: DataFrame, fact_loans: DataFrame) -> DataFrame:
    """Members whose borrower history count differs from their loan-fact row count."""
    history = borrowers.groupBy("member_id").agg(F.max("total_loans").alias("history_loans"))
    facts = (fact_loans.where(F.col("member_id").isNotNull())
             .groupBy("member_id").agg(F.count(F.lit(1)).alias("fact_loans")))
    joined = history.join(facts, "member_id", "left")
    fact_n = F.coalesce(F.col("fact_loans"), F.lit(0).cast("long"))
    return (joined.select("member_id", "history_loans", fact_n.alias("fact_loans"),
                          (F.col("history_loans") - fact_n).alias("difference"))
            .where(F.col("difference") != 0))

