"""Parsing delivered CSV files, kept as one row per line.

A data line is accepted when it splits into exactly the declared number of
fields under the quoting rules (a field in double quotes may hold commas and
doubled quotes) and every non-empty field converts to its raw type. All
parsing is done with Spark's regular-expression and cast expressions, so it
runs JVM-side, line by line, across all partitions. Every other non-header
line, empty lines included, is rejected with its file name and line number.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.functions.times import ntz_literal

# One CSV field: a quoted field (inner quotes doubled) or an unquoted field
# without commas or quotes.
_FIELD = r'(?:"(?:[^"]|"")*+"|[^,"]*+)'
# \z is the end of the text; $ would also match before a final line break.
_DATE_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_INTEGER_TEXT = r"\A[+-]?[0-9]+\z"
_DECIMAL_TEXT = r"\A[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"


def _line_pattern(n_fields: int) -> str:
    return rf"\A{_FIELD}(?:,{_FIELD}){{{n_fields - 1}}}\z"


def split_fields(line: Column) -> Column:
    """Fields of a well-formed line, in order, still quoted."""
    return F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),"), 1)


def unquote(field: Column) -> Column:
    """Strip enclosing quotes and undouble inner quotes; an empty field is NULL."""
    quoted = field.startswith('"')
    inner = F.regexp_replace(field.substr(F.lit(2), F.length(field) - 2), '""', '"')
    text = F.when(quoted, inner).otherwise(field)
    return F.when(text == "", F.lit(None).cast("string")).otherwise(text)


def _convert(text: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.LongType):
        return F.when(text.rlike(_INTEGER_TEXT), text.try_cast("long"))
    if isinstance(dtype, T.DoubleType):
        return F.when(text.rlike(_DECIMAL_TEXT), text.try_cast("double"))
    if isinstance(dtype, T.DateType):
        return F.when(text.rlike(_DATE_TEXT), text.try_cast("date"))
    return text


def parse_lines(lines: DataFrame, fields: list[T.StructField]) -> DataFrame:
    """Every non-header line with its typed ``fields`` and an ``accepted`` flag.

    Line 1 of each file is its header and is dropped here. The line is split
    and unquoted once, into an array; the typed columns and the rejection
    test then read its elements.
    """
    names, n = [f.name for f in fields], len(fields)
    body = lines.where(F.col("line_number") != 1)
    well_formed = (F.length("line") > 0) & F.col("line").rlike(_line_pattern(n))
    texts = F.transform(split_fields(F.col("line")), unquote)
    split = body.select("file_name", "line_number", "line", well_formed.alias("_ok"),
                        F.when(well_formed, texts).alias("_t"))
    typed = split.select(
        "file_name", "line_number", "line", "_ok",
        *[F.col("_t")[i].alias(f"_t_{name}") for i, name in enumerate(names)],
        *[_convert(F.col("_t")[i], f.dataType).alias(f.name) for i, f in enumerate(fields)])
    bad = [F.col(f"_t_{f.name}").isNotNull() & F.col(f.name).isNull()
           for f in fields if not isinstance(f.dataType, T.StringType)]
    any_bad = bad[0]
    for b in bad[1:]:
        any_bad = any_bad | b
    accepted = F.col("_ok") & ~F.coalesce(any_bad, F.lit(False))
    return typed.select("file_name", "line_number", "line", accepted.alias("accepted"), *names)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(~F.col("accepted")).select("file_name", "line_number", "line")


def assign_ids(accepted: DataFrame, existing_ids: DataFrame, key: str) -> DataFrame:
    """Keep supplied ids and give each line without one a new, unused id.

    New ids are ``base + file offset + line number``: ``base`` is the greatest
    id in ``existing_ids`` or among the supplied ids, and each file's offset is
    the sum of the line counts of the files named before it. Line numbers are
    unique within a file, so the ids are unique and unused, and the same input
    always gets the same ids. Only one row per file is ordered, never the
    lines themselves.
    """
    supplied_max = accepted.agg(F.max(key).alias("m"))
    existing_max = existing_ids.agg(F.max(key).alias("m"))
    base = supplied_max.unionByName(existing_max).agg(F.max("m").alias("base")).first()["base"] or 0
    files = accepted.groupBy("file_name").agg(F.max("line_number").alias("lines"))
    by_name = Window.orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("file_name", F.coalesce(F.sum("lines").over(by_name), F.lit(0)).alias("offset"))
    assigned = F.col(key).isNull()
    return (accepted.join(offsets, "file_name")
            .withColumn("assigned", assigned)
            .withColumn(key, F.when(assigned, F.lit(base) + F.col("offset") + F.col("line_number"))
                        .otherwise(F.col(key)))
            .drop("offset"))


def stamped_rows(accepted: DataFrame, columns: list[str], load_time: dt.datetime) -> DataFrame:
    """Accepted lines as rows of their raw table, loaded at ``load_time``, with the file and line that each came from."""
    return accepted.select(*columns, ntz_literal(load_time).alias("loaded_at"), "file_name", "line_number")
