"""Data-quality checks. Each returns the violating rows; an empty result passes.

``failure_counts`` evaluates many checks on one table in a single scan: the
row-wise checks are fused into one aggregate, and each uniqueness check is one
``groupBy`` on its key (combined map-side, so a repeated key costs one partial
row per task).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values of ``col`` that occur in more than one row, with their counts."""
    return (df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    return df.where(F.col(col).isNull())


def check_accepted_values(df: DataFrame, col: str, values: list[str]) -> DataFrame:
    """Rows whose non-NULL ``col`` is outside ``values``."""
    return df.where(F.col(col).isNotNull() & ~F.col(col).isin(*values))


def check_non_negative(df: DataFrame, key: str, col: str) -> DataFrame:
    return df.where(F.col(col) < 0).select(key, col)


@dataclass(frozen=True)
class Check:
    kind: str  # unique, not_null, accepted_values or non_negative
    table: str
    column: str
    values: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        return f"{self.kind}:{self.table}.{self.column}"


REPORT_SCHEMA = T.StructType([
    T.StructField("check_name", T.StringType()),
    T.StructField("failures", T.LongType()),
    T.StructField("passed", T.BooleanType()),
])


def failure_counts(df: DataFrame, checks: list[Check]) -> DataFrame:
    """One row (check_name, failures, passed) per check on one table."""
    parts = []
    rowwise = []
    for check in checks:
        c = F.col(check.column)
        if check.kind == "not_null":
            rowwise.append(F.count_if(c.isNull()).alias(check.name))
        elif check.kind == "accepted_values":
            rowwise.append(F.count_if(c.isNotNull() & ~c.isin(*check.values)).alias(check.name))
        elif check.kind == "non_negative":
            rowwise.append(F.count_if(c < 0).alias(check.name))
        elif check.kind == "unique":
            parts.append(check_unique(df.select(check.column), check.column)
                         .agg(F.count(F.lit(1)).alias("failures"))
                         .select(F.lit(check.name).alias("check_name"), "failures"))
        else:
            raise ValueError(f"unknown check kind {check.kind}")
    if rowwise:
        fused = df.agg(*rowwise)
        stacked = fused.select(F.explode(F.array(*[
            F.struct(F.lit(name).alias("check_name"), F.col(f"`{name}`").cast("long").alias("failures"))
            for name in fused.columns])).alias("r")).select("r.*")
        parts.append(stacked)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("check_name", F.col("failures").cast("long").alias("failures"),
                      (F.col("failures") == 0).alias("passed"))
