"""Keyed incremental merge of newly arrived rows into a fact table.

The merge follows a high-water mark: only rows loaded strictly after the
target's newest ``loaded_at`` count; among counted rows with one key the
greatest ``loaded_at`` wins; each winner replaces the target row with its key
or is added, and no target row is deleted.

Picking the winner is an aggregate (``max`` of a struct led by the load time),
not a window, so it combines map-side: a key repeated in a large share of the
rows never has to be sorted in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.functions.times import ntz_literal

LOADED_AT = "loaded_at"


class ConflictingVersions(ValueError):
    """The new rows hold one key in versions that differ, and latest-wins is off."""


def high_water_mark(target: DataFrame | None, col: str = LOADED_AT) -> dt.datetime | None:
    """Greatest ``col`` in the target: a one-row aggregate read by the Spark driver."""
    if target is None:
        return None
    return target.agg(F.max(col).alias("m")).first()["m"]


def counted_rows(delta: DataFrame, mark: dt.datetime | None, target_is_empty: bool,
                 col: str = LOADED_AT) -> DataFrame:
    """Rows that a merge applies: strictly after the mark; NULL load times never count.

    With an empty or missing target every row counts (a full load). The mark
    is a literal, so the filter reaches the Parquet scan.
    """
    if target_is_empty:
        return delta
    if mark is None:
        return delta.where(F.col(col).isNotNull())
    return delta.where(F.col(col) > ntz_literal(mark))


def late_rows(delta: DataFrame, mark: dt.datetime | None, col: str = LOADED_AT) -> DataFrame:
    """Rows a merge skips: NULL load time, or loaded at or before the mark."""
    c = F.col(col)
    return delta.where(c.isNull() | (c <= ntz_literal(mark)) if mark is not None else c.isNull())


def version_order(rows: DataFrame, key: str, col: str = LOADED_AT) -> Column:
    """The ordering of a key's versions: load time first, then every other column.

    The greatest value wins a merge, so ties in load time between differing
    rows are settled the same way whatever order the rows arrive in.
    """
    others = [c for c in rows.columns if c not in (key, col)]
    return F.struct(F.col(col), *[F.col(c) for c in others])


def latest_per_key(rows: DataFrame, key: str, col: str = LOADED_AT) -> DataFrame:
    """One row per key: the greatest ``version_order`` wins; exact repeats collapse."""
    picked = rows.groupBy(key).agg(F.max(version_order(rows, key, col)).alias("_best"))
    ordered = [col, *[c for c in rows.columns if c not in (key, col)]]
    return picked.select(key, *[F.col(f"_best.{c}").alias(c) for c in ordered]).select(*rows.columns)


def upsert(target: DataFrame, winners: DataFrame, key: str) -> DataFrame:
    """Replace target rows whose key is among ``winners`` and add the rest.

    Both sides shuffle on the key unless adaptive execution measures the
    winners' keys small enough to broadcast. A NULL key never matches, so such
    rows are always inserted.
    """
    kept = target.join(winners.select(key).where(F.col(key).isNotNull()), key, "left_anti")
    return kept.unionByName(winners.select(*target.columns))


def merge_latest_wins(target: DataFrame, arriving: DataFrame, key: str, col: str = LOADED_AT) -> DataFrame:
    """Merge where an arriving row replaces the stored one only if it is a newer version.

    Used by the streaming merge: batches may arrive in any order, so a row
    that ranks below the stored version of its key must not replace it.
    Applying the same rows again, or the batches in another order, gives the
    same table as one merge of all of them.
    """
    newest = latest_per_key(arriving, key, col)
    stored = target.select(key, version_order(target, key, col).alias("_stored"))
    fresher = (newest.join(stored, key, "left")
               .where(F.col("_stored").isNull() | (version_order(newest, key, col) > F.col("_stored")))
               .drop("_stored"))
    return upsert(target, fresher, key)


def key_versions(rows: DataFrame, key: str, col: str = LOADED_AT) -> DataFrame:
    """Keys occurring more than once: occurrences, distinct versions and newest load time."""
    return (rows.groupBy(key)
            .agg(F.count(F.lit(1)).alias("occurrences"),
                 F.count_distinct(F.struct(*[F.col(c) for c in rows.columns])).alias("versions"),
                 F.max(col).alias("latest_loaded_at"))
            .where(F.col("occurrences") > 1))


def require_single_versions(rows: DataFrame, key: str, col: str = LOADED_AT) -> None:
    """Stop a merge when one key arrives in differing versions."""
    conflicts = key_versions(rows, key, col).where(F.col("versions") > 1).limit(5).collect()
    if conflicts:
        raise ConflictingVersions(f"keys with differing versions in the new rows: {conflicts}")
