"""Reading the raw tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.schemas import RAW_SCHEMAS


class SchemaMismatch(ValueError):
    """A stored raw table does not have the declared columns and types."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def schema_problems(table_name: str, declared: T.StructType, stored: T.StructType) -> list[tuple]:
    """Rows (table, column, expected_type, actual_type, status) for every mismatch.

    Names compare case-insensitively and order does not matter. This compares
    two schemas from the catalog's metadata; no data is read.
    """
    stored_by_name = {f.name.lower(): f for f in stored.fields}
    declared_names = {f.name.lower() for f in declared.fields}
    problems = []
    for field in declared.fields:
        actual = stored_by_name.get(field.name.lower())
        if actual is None:
            problems.append((table_name, field.name, field.dataType.simpleString(), None, "MISSING"))
        elif actual.dataType != field.dataType:
            problems.append((table_name, field.name, field.dataType.simpleString(),
                             actual.dataType.simpleString(), "TYPE_MISMATCH"))
    for field in stored.fields:
        if field.name.lower() not in declared_names:
            problems.append((table_name, field.name, None, field.dataType.simpleString(), "EXTRA"))
    return problems


SCHEMA_PROBLEM_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("column_name", T.StringType()),
    T.StructField("expected_type", T.StringType()), T.StructField("actual_type", T.StringType()),
    T.StructField("status", T.StringType()),
])


def read_raw(spark: SparkSession, root: str, name: str, validate: bool = True) -> DataFrame:
    """Scan raw table ``name`` under ``root`` and give it its declared schema.

    With ``validate`` the stored footer schema is compared first and any missing,
    mistyped or extra column fails the read. Columns come back in declared order,
    so later projections prune the scan to the columns they use.
    """
    declared = RAW_SCHEMAS[name]
    df = spark.read.parquet(table_path(root, name))
    if validate:
        problems = schema_problems(name, declared, df.schema)
        if problems:
            raise SchemaMismatch(f"{name} does not match its declared schema: {problems}")
    stored = {f.name.lower(): f for f in df.schema.fields}
    if all(stored[f.name.lower()].name == f.name and stored[f.name.lower()].dataType == f.dataType
           for f in declared.fields if f.name.lower() in stored):
        return df.select(*[f.name for f in declared.fields])
    return df.select([F.col(stored[f.name.lower()].name).cast(f.dataType).alias(f.name) for f in declared.fields])


def raw_schema_report(spark: SparkSession, root: str, names: list[str]) -> DataFrame:
    """One row per schema problem across ``names``; empty when all conform."""
    rows = []
    for name in names:
        stored = spark.read.parquet(table_path(root, name)).schema
        rows.extend(schema_problems(name, RAW_SCHEMAS[name], stored))
    return spark.createDataFrame(rows, SCHEMA_PROBLEM_SCHEMA)
