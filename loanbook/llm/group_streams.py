"""Passes over the rows of each group in order, for groups of any size."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Sequence
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.llm.shipping import ship_library

FRAME_ROWS = 10_000


def _changes(keys: list) -> list[int]:
    """Where each run of equal keys starts, and the end."""
    return [i for i, key in enumerate(keys) if i == 0 or key != keys[i - 1]] + [len(keys)]


def stream_groups(rows: DataFrame, state: Callable, fields: Sequence[tuple[str, T.DataType]], backwards: bool = False) -> DataFrame:
    """The key and the ``fields`` that a group's state returns once it has seen the group's rows in order.

    ``state()`` makes the state of one group. Its ``add`` gets a list of values
    for each column of ``rows`` but the first two, which are the key and the
    place that rows are ordered by, as many times as the group spans batches;
    its ``results`` then gives tuples of fields. A group is never in memory as a
    whole. The key must not be null.
    """
    ship_library(rows.sparkSession)
    key, place, *others = rows.columns
    order = F.desc(place) if backwards else F.asc(place)
    schema = T.StructType([rows.schema[key]] + [T.StructField(name, kind) for name, kind in fields])

    def finished(frames: Iterable[pd.DataFrame]):
        current, group = None, None
        for frame in frames:
            keys, columns = frame[key].tolist(), [frame[c].tolist() for c in others]
            starts = _changes(keys)
            for start, end in zip(starts, starts[1:]):
                if group is None or keys[start] != current:
                    if group is not None:
                        yield from ((current, *values) for values in group.results())
                    current, group = keys[start], state()
                group.add(*[column[start:end] for column in columns])
        if group is not None:
            yield from ((current, *values) for values in group.results())

    def run(frames):
        results = finished(frames)
        while part := list(islice(results, FRAME_ROWS)):
            yield pd.DataFrame(part, columns=schema.names)

    return rows.repartition(key).sortWithinPartitions(key, order).select(key, *others).mapInPandas(run, schema)


class JoinedDigest:
    """SHA-256 of a group's texts, joined by a separator."""

    def __init__(self, separator: str):
        self.separator, self.digest, self.empty = separator.encode(), hashlib.sha256(), True

    def add(self, texts: list[str]) -> None:
        joined = self.separator.join(text.encode() for text in texts)
        self.digest.update(joined if self.empty else self.separator + joined)
        self.empty = False

    def results(self):
        yield (self.digest.hexdigest(),)


def joined_digests(rows: DataFrame, separator: str) -> DataFrame:
    """The group and the ``sha256`` of its texts in order of place; ``rows`` has a group, a place and a text without nulls."""
    return stream_groups(rows, lambda: JoinedDigest(separator), [("sha256", T.StringType())])
