"""Mending what incremental runs and incomplete records leave behind."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.operators import merge as MG
from loanbook.plans.checks import orphan_loans
from loanbook.sources.store import TableStore


def late_changes(fact: DataFrame, late: DataFrame, key: str) -> DataFrame:
    """The newest of the ``late`` rows per key that the fact lacks or has only in an older version.

    They keep the fact's columns, with the ``action`` they need and the
    ``previous_loaded_at`` of the row they replace. A row without a load time
    is older than any other.
    """
    stored = fact.groupBy(key).agg(F.max(MG.LOADED_AT).alias("previous_loaded_at")).withColumn("action", F.lit("REPLACED"))
    newer = F.col(MG.LOADED_AT) > F.col("previous_loaded_at")
    dated = F.col(MG.LOADED_AT).isNotNull() & F.col("previous_loaded_at").isNull()
    return (MG.latest_per_key(late, key).join(stored, key, "left").where(F.col("action").isNull() | newer | dated)
            .withColumn("action", F.coalesce("action", F.lit("INSERTED"))))


def repair_facts(store: TableStore, late: dict[str, tuple[DataFrame, str, str]]) -> DataFrame:
    """Bring late rows into the stored facts, in one commit; return what changed.

    ``late`` holds, for each fact, its late rows, their source's name and the
    key. The changes are written once, so they aren't worked out again for the
    fact. A second run finds nothing to change.
    """
    staged, reports = {}, []
    for name, (rows, source, key) in late.items():
        fact = store.read(name)
        version, count = store.stage(f"{name}_late_changes", late_changes(fact, rows, key))
        changes = store.read_version(f"{name}_late_changes", version)
        if count:
            staged[name] = store.stage(name, MG.upsert(fact, changes, key))
        reports.append(changes.select(F.lit(source).alias("source"), F.col(key).alias("record_id"), "action", "previous_loaded_at", MG.LOADED_AT))
    store.commit(staged)
    report = reports[0]
    for other in reports[1:]:
        report = report.unionByName(other)
    return report


# The credit fields of a loan and of a customer record that tell who borrowed.
CREDIT_FIELDS = {"earliest_cr_line": "credit_history_start_date", "revol_bal": "revolving_balance",
                 "total_acc": "total_accounts", "pub_rec": "public_records"}


def orphan_loan_borrowers(stg_loans: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """Each loan without a known member, with the number of members whose credit record equals it, and the member if there is one.

    A null equals nothing. Members are counted per credit record before they
    meet the loans, so a common record doesn't multiply them.
    """
    records = stg_customers.select("member_id", *[F.col(theirs).alias(ours) for ours, theirs in CREDIT_FIELDS.items()]).dropna()
    members = records.distinct().groupBy(*CREDIT_FIELDS).agg(F.count(F.lit(1)).alias("members"), F.min("member_id").alias("member"))
    orphans = orphan_loans(stg_loans, stg_customers, keep=tuple(CREDIT_FIELDS)).drop("member_id")
    return orphans.join(members, list(CREDIT_FIELDS), "left").select(
        "loan_id", "reason", F.coalesce("members", F.lit(0)).cast("long").alias("candidates"),
        F.when(F.col("members") == 1, F.col("member")).alias("matched_member_id"))
