"""Columns that Python computes from texts, a few hundred rows at a time."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from loanbook.llm.shipping import ship_library

SLICE_ROWS = 512


def add_text_columns(docs: DataFrame, fields: Sequence[tuple[str, T.DataType]],
                     compute: Callable[[list[str | None]], Sequence], keep: Sequence[str] = ("doc_id",),
                     text_col: str = "text", slice_rows: int = SLICE_ROWS) -> DataFrame:
    """The ``keep`` columns of ``docs`` and the ``fields`` that ``compute`` derives from the texts.

    ``compute`` gets a list of texts (None for null) and returns one sequence
    of values per field. A field replaces a kept column of the same name; all
    other columns of ``docs`` are left out. Rows are never dropped or merged.
    """
    ship_library(docs.sparkSession)
    names = [name for name, _ in fields]
    kept = [c for c in keep if c not in names]
    source = docs.select(*kept, F.col(text_col).cast("string").alias("_text_to_read"))
    schema = T.StructType([source.schema[c] for c in kept] + [T.StructField(n, t) for n, t in fields])
    types = [to_arrow_type(t) for _, t in fields]

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, slice_rows):
                part = batch.slice(start, slice_rows)
                values = compute(part.column(len(kept)).to_pylist())
                arrays = [pa.array(v, type=t) for v, t in zip(values, types, strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns[:len(kept)], *arrays], names=kept + names)

    return source.mapInArrow(run, schema)
